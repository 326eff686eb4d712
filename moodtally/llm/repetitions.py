"""Finding stretches of text that repeat with a period, and collapsing them.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart
are equal) that holds at least two periods and can't be extended either way.
Crawled pages and generated texts have many: a phrase said forty times over.

Runs are found with an enhanced suffix array of the words.  A stretch ``ww``
whose next word breaks the period lies in two children of the LCP interval of
depth ``|w|``.  So for each interval, every suffix ``i`` of the smaller child is
tested: is ``i + depth`` or ``i - depth``, by its place in the array, in the
other child?  That takes n log n tests, without any tree.  Each square found is
rotated to the left as far as the period goes; squares that end up with the
same bounds are one run, and the least period is its own.

The texts of a batch share one array.  No two of them have a word in common
there, so that nothing is found across texts.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtally.llm.columns import free_name

# Words in one suffix array, unless a single text has more, and suffixes tested at a time.
BATCH_WORDS = 400_000
TESTS = 4_000_000


class SuffixArray:
    """The sorted suffixes of ``codes``, whose last code occurs once.

    ``ranks[k][i]`` is the same for equal stretches of ``2**k`` codes, which
    lets us compare any two stretches in a few steps, forwards and backwards.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        self.ranks = []
        rank, at, key = np.zeros(n, np.int32), np.arange(n), codes[self.order]
        while True:
            first = np.ones(len(at), bool)
            first[1:] = key[1:] != key[:-1]
            rank = rank.copy()
            rank[self.order[at]] = np.maximum.accumulate(np.where(first, at, 0))
            self.ranks.append(rank)
            # Only suffixes that still share their rank are sorted on.
            shared = ~first
            shared[:-1] |= ~first[1:]
            at = at[shared]
            if not len(at):
                break
            suffixes, length = self.order[at], 1 << (len(self.ranks) - 1)
            # Two equal stretches can't hold the last code, so there is always something behind them.
            key = rank[suffixes].astype(np.int64) * n + rank[np.minimum(suffixes + length, n - 1)]
            by_key = np.argsort(key, kind="stable")
            self.order[at], key = suffixes[by_key], key[by_key]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes from ``a`` and from ``b`` on are equal."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many codes up to ``a`` and up to ``b`` are equal, for ``a < b``."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            start = a - length - (1 << k)
            same = self.ranks[k][np.maximum(start, 0)] == self.ranks[k][np.maximum(start, 0) + b - a]
            length += (same & (start >= 0)).astype(np.int64) << k
        return length


def _parts(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border ``j`` between sorted suffixes: where the part before it begins and the one after it ends.

    ``depths[j]`` is what suffixes ``j - 1`` and ``j`` have in common.  All
    suffixes of both parts share as much, and those of different parts no more.
    """
    begin, end, waiting = [0] * len(depths), [len(depths)] * len(depths), []
    for j, depth in enumerate(depths):
        while waiting and depths[waiting[-1]] >= depth:
            end[waiting.pop()] = j
        if waiting:
            begin[j] = waiting[-1]
        waiting.append(j)
    return np.array(begin), np.array(end)


def _squares(array: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """``start, period`` of each stretch ``ww`` whose next code isn't the first of ``w``."""
    order, place = array.order, array.ranks[-1]
    alike = np.flatnonzero(array.ranks[0][order[1:]] == array.ranks[0][order[:-1]]) + 1
    depths = np.zeros(len(order), np.int64)
    depths[alike] = array.common(order[alike - 1], order[alike])
    begin, end = (x[alike] for x in _parts(depths.tolist()))
    depth, left = depths[alike], alike - begin <= end - alike
    # The smaller part is looked through, the other one is looked up.
    low, high = np.where(left, begin, alike), np.where(left, alike, end)
    other_low, other_high = np.where(left, alike, begin), np.where(left, end, alike)
    found, done = [], np.concatenate([[0], np.cumsum(high - low)])
    cuts = np.unique(np.append(np.searchsorted(done, np.arange(0, done[-1], TESTS)), len(low)))
    for a, b in zip(cuts, cuts[1:]):
        size = high[a:b] - low[a:b]
        at = np.repeat(np.arange(a, b), size)
        suffix = order[np.arange(len(at)) + np.repeat(low[a:b] - (done[a:b] - done[a]), size)]
        for sign in (1, -1):
            partner = suffix + sign * depth[at]
            inside = (partner >= 0) & (partner < len(order))
            where = place[np.where(inside, partner, 0)]
            hit = inside & (where >= other_low[at]) & (where < other_high[at])
            found.append((np.minimum(suffix, partner)[hit], depth[at[hit]]))
    starts, periods = zip(*found) if found else ([np.zeros(0, np.int64)],) * 2
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(codes: np.ndarray, least: int = 12) -> np.ndarray:
    """Rows ``start, length, period``, by start, then period: each run of at least ``least`` codes.

    The last code must occur once.
    """
    array = SuffixArray(codes)
    start, period = _squares(array)
    end = start + 2 * period
    start = start - array.common_before(start, start + period)
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    # A run also has squares of twice its period, three times and so on.
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack([start, end - start, period], 1)[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[list[bytes]], least: int) -> list[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without the repetitions."""
    codes, starts, new = [], [], count()
    for words in texts:
        starts.append(len(codes))
        known = {}
        codes.extend(map(known.setdefault, words, new))
        codes.append(next(new))  # ends the text
    runs = runs_of(np.array(codes), least)
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    at = np.searchsorted(runs[:, 0], [*starts, len(codes)])
    out = []
    for words, start, a, b in zip(texts, starts, at, at[1:]):
        if a < b:
            words = [words[i] for i in np.flatnonzero(kept[start : start + len(words)])]
        out.append((runs[a:b] - [start, 0, 0], b" ".join(words)))
    return out


def collapse_repetitions(documents: DataFrame, least: int = 12) -> DataFrame:
    """``documents`` with the columns ``runs`` and ``collapsed`` for ``text``.

    Words are what lies between spaces and the characters 9 to 13.  ``runs``
    lists ``start, length, period`` of each run of ``least`` words or more, in
    words from 0, by start, then period.  ``collapsed`` has the words joined by
    a space, without those that lie behind the first period of any run.  A null
    or blank text has no runs, and its ``collapsed`` is empty.  Columns of
    these names are replaced; each row is treated by itself, repeated or not.
    """

    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed, group, size = [], [], [], 0

        def finish():
            for own, text in _collapsed(group, least):
                runs.append(own)
                collapsed.append(text)

        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            if group and size + len(words) > BATCH_WORDS:
                finish()
                group, size = [], 0
            group.append(words)
            size += len(words) + 1
        if group:
            finish()
        every = np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in every.T.astype(np.int64)], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    result = free_name(documents, "repetitions")
    kept = [f"`{c}`" for c in documents.columns if c.lower() not in ("runs", "collapsed")]
    return documents.withColumn(result, found("text")).select(*kept, f"{result}.runs", f"{result}.collapsed")
