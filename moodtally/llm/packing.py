"""Packing documents into training sequences of a fixed length.

Documents keep their order.  Their tokens form one stream per partition, which
is cut into sequences by dynamic programming: cuts fall at ends of documents
or sentences (inside a very long sentence also elsewhere), and the sum of
padding and of penalties for cutting a document is least.  The best start for
each cut is the least value in a sliding window, kept by a monotone queue, so
that time grows with the number of possible cuts alone.

A sequence is padded to ``length`` tokens unless it has a power of two of them.
The stream is settled a block of tokens at a time; what follows the last
settled cut goes on with the next block, so memory stays bounded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
# What a cut costs, in tokens of padding.
SENTENCE_CUT = 1
OTHER_CUT = 16
# What a sequence shorter than the fixed length costs beside its padding.
SHORT_SEQUENCE = 8
# Of several sentences that end within so many tokens, the first end counts.
SENTENCE_TOKENS = 8
# Distance of possible cuts inside a long sentence and at the end of a partition.
STRIDE = 64
BLOCK_TOKENS = 1_000_000
CACHED_WORDS = 1_500_000
# Texts that a worker takes out of a batch at once.
TEXTS_AT_ONCE = 200

_SPACE = "\t-\r \x85\xa0  -     　"
_SPACE_RUN = re.compile(f" [{_SPACE}]")


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    A byte-level BPE never joins a space followed by a word to what stands
    before it, so a text splits there and its words are encoded once each.
    Texts with runs of white space are encoded as a whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        ends = [t.endswith((".", "!", "?", "Ċ")) for t in map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))]
        self.ends_sentence = np.array(ends)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.starts_word = np.array([t.startswith("Ġ") for t in tokens])

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _learn(self, new: set[str]) -> None:
        """Encode words; those that follow a space as one text, as a call for each costs more than its encoding."""
        alone = [w for w in new if w[:1] in ("", " ")]
        self.known.update(zip(alone, self._encoded([w[1:] if w else " " for w in alone])))
        spaced = [w for w in new if w[:1] not in ("", " ")]
        if spaced:
            ids = np.frombuffer(self._encoded([" " + " ".join(spaced)])[0], "<u4")
            starts = np.flatnonzero(self.starts_word[ids]) * 4
            found, ends = ids.tobytes(), [*starts[1:].tolist(), 4 * len(ids)]
            self.known.update((w, found[a:b]) for w, a, b in zip(spaced, starts.tolist(), ends, strict=True))

    def encode(self, text: str | None) -> np.ndarray:
        if _SPACE_RUN.search(text or "") or "<|" in (text or ""):
            return np.frombuffer(self._encoded([text])[0], "<u4")
        words = (text or "").split(" ")
        words[0] = " " + words[0]  # marks the only word without a space before it
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def best_cuts(places: np.ndarray, penalty: np.ndarray, length: int, to_end: bool) -> list[int]:
    """The cuts among ``places`` (ascending, from 0) that cost least.

    With ``to_end`` the last place is a cut; otherwise the last cut is the
    cheapest one within ``length`` of it.
    """
    exact: dict[int, list[int]] = {}
    for k in range(length.bit_length()):
        if 2**k < length:
            at = np.searchsorted(places, places - 2**k)
            for j in np.flatnonzero((places >= 2**k) & (places[at] == places - 2**k)):
                exact.setdefault(int(j), []).append(int(at[j]))
    place, extra = places.tolist(), penalty.tolist()
    cost, before = [0] * len(place), [0] * len(place)
    queue = deque([0])  # starts, with cost + place ascending
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0]] < here - length:
            queue.popleft()
        i = queue[0]
        least = cost[i] + place[i] + length - here
        if j in exact:
            for start in exact[j]:
                if cost[start] + SHORT_SEQUENCE < least:
                    i, least = start, cost[start] + SHORT_SEQUENCE
        cost[j], before[j] = least + extra[j], i
        whole = cost[j] + here
        while queue and cost[queue[-1]] + place[queue[-1]] >= whole:
            queue.pop()
        queue.append(j)
    j = len(place) - 1
    if not to_end:
        near = range(int(np.searchsorted(places, places[-1] - length)), len(place))
        j = min(near, key=lambda x: (cost[x], -x)) or j
    cuts = []
    while j:
        cuts.append(place[j])
        j = before[j]
    return [0, *reversed(cuts)]


def possible_cuts(ids: np.ndarray, ends: np.ndarray, ends_sentence: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``ids`` may be cut, and the penalty of each; ``ends`` are the ends of documents."""
    sentence = np.flatnonzero(ends_sentence[ids]) + 1
    sentence = sentence[np.diff(sentence // SENTENCE_TOKENS, prepend=-1) > 0]
    places = np.unique(np.concatenate([[0], sentence, ends]))
    gaps = np.flatnonzero(np.diff(places) > 4 * STRIDE)
    inside = [np.arange(places[g] + STRIDE, places[g + 1], STRIDE) for g in gaps]
    if last:
        inside.append(np.arange(len(ids), max(0, len(ids) - 64 * STRIDE), -STRIDE))
    places = np.unique(np.concatenate([places, *inside]))
    penalty = np.full(len(places), OTHER_CUT)
    penalty[np.searchsorted(places, sentence)] = SENTENCE_CUT
    penalty[np.searchsorted(places, ends)] = 0
    return places, penalty


def pack(documents: DataFrame, tokenizer_dir: str | None = None, length: int = 2048) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``ids``, the tokens as little-endian 32-bit numbers;
    ``doc_tokens``, the document's tokens with the end mark; ``sequence_id``;
    ``offset`` in the sequence.  Null texts count as empty and give the end
    mark alone.  Every row is packed, repeated ones too.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)

    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in columns])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # doc_id, tokens before, ids, tokens of the document

        def settled(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting
            ids = np.concatenate([w[2] for w in waiting])
            ends = np.cumsum([len(w[2]) for w in waiting])
            cuts = best_cuts(*possible_cuts(ids, ends, words.ends_sentence, last), length, last)
            rows, rest, cut = [], [], 1
            for (doc_id, before, own, total), end in zip(waiting, ends.tolist()):
                at = end - len(own)
                while at < end:
                    if cut == len(cuts):
                        rest.append((doc_id, before + at - (end - len(own)), own[at - end :], total))
                        break
                    to = min(end, cuts[cut])
                    piece = own[len(own) - (end - at) : len(own) - (end - to)]
                    rows.append((doc_id, before + at - (end - len(own)), to - at, piece.tobytes(), total, sequence, at - cuts[cut - 1]))
                    if to == cuts[cut]:
                        cut, sequence = cut + 1, sequence + 1
                    at = to
            waiting = rest
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.types)], schema=kinds)

        held = 0
        # Only a few texts of a batch are Python strings at a time.
        parts = (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE))
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = np.append(words.encode(text), np.uint32(END_OF_DOCUMENT))
                waiting.append((doc_id, 0, ids, len(ids)))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield settled(False)
                    held = sum(len(w[2]) for w in waiting)
        if waiting:
            yield settled(True)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
