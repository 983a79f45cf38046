"""Stretches of a text that repeat with a period, such as a generator caught in a loop.

A run is a longest stretch whose words equal those one period before, over at least four periods. The
words of many documents are searched at once by internal pattern matching:

* Suffixes are ranked by their first 1, 2, 4, ... words, which also sorts them into a suffix array.
* Every run holds a dyadic block (as many words as a power of two, from a multiple of it) that occurs
  again one period later, and the block's size tells within which window. A wavelet tree over the suffix
  array finds the block's next occurrence at or after a place.
* A block's occurrences within such a window form an arithmetic progression, whose steps are the
  candidate periods. Each candidate is extended both ways as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.rows import text_slices

LEAST_PERIODS = 4
LEAST_WORDS = 6


def suffix_ranks(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for k = 0, 1, ... every suffix's rank by its first 2**k words.

    A rank is the number of suffixes that sort before all of its equals. Only suffixes that still have an equal are
    sorted anew, and the last ranks have none.
    """
    order = np.argsort(words, kind="stable")
    ranks, open_, keys, length = [], np.arange(len(words)), words[order], 1
    while True:
        first = np.ones(len(open_), bool)
        first[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(first)
        rank = ranks[-1].copy() if ranks else np.empty(len(words), np.int32)
        rank[order[open_]] = np.repeat(open_[starts], np.diff(np.append(starts, len(open_))))
        ranks.append(rank)
        alone = first & np.append(first[1:], True)
        open_ = open_[~alone]  # places in the suffix array
        if not len(open_):
            return order, ranks
        at = order[open_]
        after = at + length
        follows = np.where(after < len(words), rank[np.minimum(after, len(words) - 1)] + 1, 0)
        keys = rank[at].astype(np.int64) * (len(words) + 1) + follows
        resort = np.argsort(keys, kind="stable")
        order[open_], keys, length = at[resort], keys[resort], 2 * length


class WaveletTree:
    """Order statistics over slices of an array of whole numbers, many slices at a time."""

    def __init__(self, values: np.ndarray, limit: int):
        self.levels = []  # for each bit from the highest: zeros before each place, and zeros in all
        for bit in reversed(range(limit.bit_length())):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int64)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros, zeros[-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def _down(self, zeros, total, left, right, one):
        a, b = zeros[left], zeros[right]
        return np.where(one, total + left - a, a), np.where(one, total + right - b, b)

    def below(self, left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each slice are less than its bound, which is at most the tree's limit."""
        count = np.zeros(len(left), np.int64)
        for bit, zeros, total in self.levels:
            one = (bound >> bit & 1).astype(bool)
            count += np.where(one, zeros[right] - zeros[left], 0)
            left, right = self._down(zeros, total, left, right, one)
        return count

    def nth(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value at ``place`` (from 0) of each sorted slice."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros, total in self.levels:
            count = zeros[right] - zeros[left]
            one = place >= count
            value |= one.astype(np.int64) << bit
            place = np.where(one, place - count, place)
            left, right = self._down(zeros, total, left, right, one)
        return value


def _candidates(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods among which every run has one inside it."""
    n, none = len(order), np.zeros(0, np.int64)
    if len(ranks) < 2:
        return none, none
    # Only suffixes whose first two words occur again take part.
    repeated = np.bincount(ranks[1], minlength=n)[ranks[1][order]] > 1
    kept = np.concatenate([[0], np.cumsum(repeated)])
    tree = WaveletTree(order[repeated].astype(np.int64), n)
    places, periods = [none], [none]
    for k in range(1, len(ranks)):
        size, block = 2**k, np.arange(0, n, 2**k)
        sizes = np.bincount(ranks[k], minlength=n)[ranks[k][block]]
        block = block[sizes > 1]
        left = ranks[k][block].astype(np.int64)
        left, right = kept[left], kept[left + sizes[sizes > 1]]
        # A run of four periods or more holds a block of this size that recurs after one of these periods.
        least, most = (2 * size + 1) // 3, (4 * size - 2) // 3
        before = tree.below(left, right, np.minimum(block + least, n))
        found = tree.below(left, right, np.minimum(block + most + 1, n)) - before
        some = found > 0
        block, left, right, before, found = (x[some] for x in (block, left, right, before, found))
        start = tree.nth(left, right, before)
        step = tree.nth(left, right, before + np.minimum(1, found - 1)) - start
        # A progression unbroken from the block on has its step as period: its first place tells enough.
        since = before - tree.below(left, right, block)
        unbroken = (step > 0) & (since * step == start - block)
        found = np.where(unbroken, 1, found)
        nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        places.append(np.repeat(block, found))
        periods.append(np.repeat(start - block, found) + nth * np.repeat(step, found))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Start, length and (smallest) period of every run of an array of word numbers, by start, then period."""
    order, ranks = suffix_ranks(words)
    place, period = _candidates(order, ranks)
    n, start, end = len(words), place.copy(), place.copy()
    for k in reversed(range(len(ranks))):
        rank, size = ranks[k], 2**k
        far = np.minimum(end + period, n - 1)
        end += size * ((end + period < n) & (rank[np.minimum(end, n - 1)] == rank[far]))
        back = np.maximum(start - size, 0)
        start -= size * ((start >= size) & (rank[back] == rank[np.minimum(back + period, n - 1)]))
    length = end + period - start
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    runs = np.stack([start[long], length[long], period[long]], axis=1)
    # The same stretch also repeats with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _searched(texts: list[str | None]) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    split = [(text or "").encode().split() for text in texts]  # at ASCII white space
    ends = np.cumsum([0, *map(len, split)])
    numbers = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode().indices
    own = np.repeat(np.arange(len(split)), np.diff(ends))  # words of two texts are never equal
    runs = find_runs(own * len(numbers) + numbers.to_numpy()) if len(numbers) else np.zeros((0, 3), np.int64)

    start, length, period = runs.T
    again = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    dropped = np.cumsum(again) > 0
    of = np.searchsorted(ends, start, "right") - 1
    for i in np.unique(of).tolist():
        split[i] = [split[i][j] for j in np.flatnonzero(~dropped[ends[i] : ends[i + 1]]).tolist()]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (start - ends[of], length, period)], fields=list(_RUN))
    bounds = np.searchsorted(of, np.arange(len(split) + 1))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
    return pa.array(np.diff(ends)), lists, pa.array([b" ".join(words).decode() for words in split], pa.string())


def with_runs(docs: DataFrame, text_col: str = "text", chunk_chars: int = 1 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``, which replace columns of these names.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists start, length and smallest
    period, all in words, of every run of at least four periods and six words, by start, then period.
    ``collapsed`` joins by single spaces the words that no run holds after its first period. Null and empty
    texts have no words, no runs and an empty ``collapsed``. A task holds texts of about ``chunk_chars``, or
    one longer text, at a time.
    """
    added = {"n_words": "long", "runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_col, chunk_chars):
            yield pa.RecordBatch.from_arrays([*part.columns, *_searched(part[text_col].to_pylist())], names)

    kept = docs.drop(*added)
    names = [*kept.columns, *added]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{c} {t}" for c, t in added.items())])
    return kept.mapInArrow(searched, schema)


def run_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    found = with_runs(docs.select(id_col, "text")).drop("text")
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"].alias("length")))
    best = F.array_max(ranked)
    return found.withColumn("best", best).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
