"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One automaton over all pieces of a model reads a text once.  At each character
its output links name the pieces that end there, and each of them may extend
the best path to its start: the Viterbi search over all ways to cut the text.

For a unigram model the path with the highest sum of scores wins.  For a BPE
model only paths are allowed in which every two neighbours would also result
from merging their characters by rank; exactly one path is left, the one that
BPE merging gives.  Characters without a piece become bytes.

Pieces never reach over the start of a word, so words are encoded one at a
time, and frequent ones are looked up.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Words kept in each of two generations, and pairs of pieces whose fit is kept.
CACHED_WORDS = 150_000
CACHED_PAIRS = 250_000
# Documents whose ids a worker hands back at a time.
SLICE = 1_000
_NEVER = -float("inf")
_WORD = re.compile(" +[^ ]*")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of the model file at ``path``.

    Texts are taken as they are, without Unicode normalisation.  ``bpe`` tells
    how the model was trained.
    """

    def __init__(self, path: str, bpe: bool = True):
        model = SentencePieceProcessor(model_file=path)
        self.bpe = bpe
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.scores: dict[str, float] = {}
        self.score_of = [0.0] * len(self.pieces)
        self.length_of = [len(p) for p in self.pieces]
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
                self.scores[piece] = self.score_of[i] = model.get_score(i)
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.lowest = min(self.scores.values(), default=0.0) - 10
        self.fits = lru_cache(CACHED_PAIRS)(self._fits)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.texts = [values.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.pieces)]

    def merged(self, text: str) -> list[str]:
        """BPE by its definition: join the best-scored neighbours, leftmost first, until none is left."""
        parts, scores = list(text), self.scores
        while True:
            pairs = [scores.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = max(pairs, default=_NEVER)
            if best == _NEVER:
                return parts
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: int, right: int) -> bool:
        both = self.pieces[left] + self.pieces[right]
        return both not in self.scores and self.merged(both) == [self.pieces[left], self.pieces[right]]

    def _last_by_merging(self, word: str) -> list[int]:
        """The last piece of the only allowed path to each place, -1 where no piece ends."""
        last, fits, length_of, settled = [-1] * (len(word) + 1), self.fits, self.length_of, -1
        for end, piece in self.automaton.iter(word):
            if end != settled:
                before = last[end + 1 - length_of[piece]]
                if before < 0 or fits(before, piece):
                    last[end + 1], settled = piece, end
        return last

    def _last_by_score(self, word: str) -> list[int]:
        """The last piece of the best path to each place, -1 for a character that is no piece."""
        best, last, done = [0.0, *[_NEVER] * len(word)], [-1] * (len(word) + 1), 0
        for end, piece in [*self.automaton.iter(word), (len(word), None)]:
            while done < end:
                done += 1
                if best[done - 1] + self.lowest > best[done]:
                    best[done], last[done] = best[done - 1] + self.lowest, -1
            if piece is not None:
                total = best[end + 1 - self.length_of[piece]] + self.score_of[piece]
                if total > best[end + 1]:
                    best[end + 1], last[end + 1] = total, piece
        return last

    def _word(self, word: str) -> bytes:
        last = self._last_by_merging(word) if self.bpe else self._last_by_score(word)
        ids, place = array("i"), len(word)
        while place:
            piece = last[place]
            if piece >= 0:
                ids.append(piece)
                place -= self.length_of[piece]
            else:
                place -= 1
                ids.extend(self.bytes.get(b, self.unknown) for b in reversed(word[place].encode("utf-8", "replace")))
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or empty one."""
        if not text:
            return np.zeros(0, np.int32)
        words = text.split(" ")
        if "" in words or SPACE in text:  # runs of spaces are pieces, too
            words = [w.replace(" ", SPACE) for w in _WORD.findall(" " + text.replace(SPACE, " "))]
        else:
            words = [SPACE + w for w in words]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        for word in set(words).difference(self.known):
            self.known[word] = self.older.get(word) or self._word(word)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` turned into ``ids``; a literal ``▁`` comes back as a space."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_codecs: dict[tuple, PieceCodec] = {}


def codec(path: str, bpe: bool = True) -> PieceCodec:
    """The codec of this Python worker for the model file at ``path``."""
    if (path, bpe) not in _codecs:
        _codecs[path, bpe] = PieceCodec(path, bpe)
    return _codecs[path, bpe]


def encode_documents(documents: DataFrame, model: str, bpe: bool = True) -> DataFrame:
    """``doc_id, ids, exact`` for each row; ``model`` is a model file that every executor has.

    ``exact`` tells whether decoding gives the text back; it doesn't where a
    text holds a literal ``▁`` or half a surrogate pair.  Null texts count as
    empty and have no ids.
    """

    @F.pandas_udf("ids array<int>, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(model, bpe)
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                texts = batch.iloc[at : at + SLICE]
                ids = [own.encode(t) for t in texts]
                yield pd.DataFrame({"ids": ids, "exact": [own.decode(i) == (t or "") for i, t in zip(ids, texts)]})

    return documents.select("doc_id", encoded("text").alias("e")).select("doc_id", "e.ids", "e.exact")


def decode_documents(encoded: DataFrame, model: str, bpe: bool = True) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give an empty text."""

    @F.pandas_udf("string")
    def decoded(lists: pd.Series) -> pd.Series:
        return pd.Series([codec(model, bpe).decode(x) if x is not None else "" for x in lists])

    return encoded.select("doc_id", decoded("ids").alias("text"))
