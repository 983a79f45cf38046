"""Removal of passages that an earlier document already holds.

A *window* is a run of ``window_words`` consecutive words of one document. A word is removed when a
window covering it also starts in a document with a smaller id. Repeated windows are found level by
level: word runs of a short length are compared first, and only windows whose short runs are
repeated are compared at about twice that length, until the full window length is reached. Unique
text, the bulk of most corpora, drops out at the first level.

Each level compares hashes, not text. At a level of ``n`` words a window is represented by the
smallest hash among its ``n``-word runs. Equal windows have equal runs, so no repeat is missed, and
neighbouring windows mostly share their smallest run, so the first level sends about a quarter of
the positions. A false match would need 64-bit collisions of independent hashes at every level.

Documents are dealt into groups of bounded text size by a hash of their id. A group sends each
distinct hash once, however many of its documents hold it, so a passage found in a large share of
the corpus never gathers in one task.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import read_table

_LAST_ID = np.iinfo(np.int64).max  # stands for a null id: larger than any other
_SENT = "bucket int, part long, hashes binary, owners binary, owner_ids binary"
_ANSWERS = "part long, level int, bucket int, found binary"


def level_lengths(window_words: int, shortest: int = 7) -> list[int]:
    """Run lengths compared in turn: each at most twice the one before, ending at the window."""
    lengths = [window_words]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _Words:
    """The hashed words of a group's documents, as one stream with a row number per word."""

    def __init__(self, ids: pa.ChunkedArray, texts: pa.ChunkedArray):
        self.ids = np.array([_LAST_ID if i is None else i for i in ids.to_pylist()], np.int64)
        self.texts = texts
        counts, hashes = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        self.counts = np.array(counts, np.int64)
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.rows = np.repeat(np.arange(len(counts)), self.counts)

    def runs(self, length: int) -> np.ndarray:
        """A hash of every run of ``length`` words in the stream, document bounds ignored."""
        factors = np.random.default_rng(length).integers(0, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)
        n = max(0, len(self.hashes) - length + 1)
        total = np.zeros(n, np.uint64)
        for k, factor in enumerate(factors):
            total += self.hashes[k : k + n] * factor
        total ^= total >> np.uint64(32)
        return total * np.uint64(0x9E3779B97F4A7C15)

    def windows(self, length: int) -> np.ndarray:
        """Start positions of the windows that lie inside one document."""
        starts = np.arange(max(0, len(self.hashes) - length + 1))
        return starts[self.rows[starts] == self.rows[starts + length - 1]] if len(starts) else starts

    def keys(self, starts: np.ndarray, length: int, window: int) -> np.ndarray:
        """For each window, the smallest hash among its runs of ``length`` words."""
        runs = self.runs(length)
        if not len(starts):
            return np.empty(0, np.uint64)
        key = runs[starts]
        for k in range(1, window - length + 1):
            np.minimum(key, runs[starts + k], out=key)
        return key


def _distinct(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, each window's place among them, and each key's smallest and largest id."""
    found, place = np.unique(keys, return_inverse=True)
    first = np.full(len(found), _LAST_ID, np.int64)
    last = np.full(len(found), np.iinfo(np.int64).min, np.int64)
    np.minimum.at(first, place, ids)
    np.maximum.at(last, place, ids)
    return found, place, first, last


def _survivors(words: _Words, answers: dict, lengths: list[int], buckets: int):
    """Windows left after the answered levels, with what is needed to ask or answer the next one."""
    window = lengths[-1]
    starts = words.windows(window)
    for level, length in enumerate(lengths):
        ids = words.ids[words.rows[starts]] if len(starts) else np.empty(0, np.int64)
        found, place, first, last = _distinct(words.keys(starts, length, window), ids)
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        if level not in answers:
            return starts, found, place, first, bucket
        seen = np.zeros(len(found), bool)
        for b, bits in answers[level]:
            own = np.flatnonzero(bucket == b)
            seen[own] = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(own)).astype(bool)
        if length == window:
            return starts[seen[place] | (ids > first[place])], found, place, first, bucket
        starts = starts[(seen | (first < last))[place]]
    raise AssertionError("the last level is the window itself")


def _answers(table: pa.Table) -> dict:
    out: dict[int, list] = {}
    for row in table.to_pylist():
        out.setdefault(row["level"], []).append((row["bucket"], row["found"]))
    return out


def _ask(part: int, docs: pa.Table, answers: dict, lengths: list[int], buckets: int) -> pa.Table:
    """One row per bucket: the group's distinct hashes that fall into it and who holds them first."""
    words = _Words(docs["id"], docs["text"])
    _, found, _, first, bucket = _survivors(words, answers, lengths, buckets)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = {"bucket": [], "part": [], "hashes": [], "owners": [], "owner_ids": []}
    for b in range(buckets):
        own = order[bounds[b] : bounds[b + 1]]
        if len(own):
            ids, owners = np.unique(first[own], return_inverse=True)
            values = (b, part, found[own].tobytes(), owners.astype(np.uint32).tobytes(), ids.tobytes())
            for column, value in zip(rows.values(), values):
                column.append(value)
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    return pa.table({name: pa.array(v, kind) for (name, v), kind in zip(rows.items(), kinds)})


def _match(sent: pa.Table, level: int, final: bool) -> pa.Table:
    """Answer one bucket: which hashes other groups hold too, at the last level in an earlier document."""
    hashes = [np.frombuffer(h.as_py(), np.uint64) for h in sent["hashes"]]
    every = np.concatenate(hashes)
    values, place, counts = np.unique(every, return_inverse=True, return_counts=True)
    if final:
        ids = np.concatenate(
            [
                np.frombuffer(i.as_py(), np.int64)[np.frombuffer(o.as_py(), np.uint32)]
                for i, o in zip(sent["owner_ids"], sent["owners"])
            ]
        )
        first = np.full(len(values), _LAST_ID, np.int64)
        np.minimum.at(first, place, ids)
        found = ids > first[place]
    else:
        found = counts[place] > 1
    ends = np.cumsum([len(h) for h in hashes])
    bits = [np.packbits(found[end - len(h) : end]).tobytes() for h, end in zip(hashes, ends)]
    return pa.table(
        {
            "part": sent["part"].combine_chunks().cast(pa.int64()),
            "level": pa.array([level] * len(bits), pa.int32()),
            "bucket": sent["bucket"].combine_chunks().cast(pa.int32()),
            "found": pa.array(bits, pa.binary()),
        }
    )


def _clean(docs: pa.Table, answers: dict, lengths: list[int], buckets: int) -> pa.Table:
    """Each document's kept text (its kept words joined by a space) and its word counts."""
    words = _Words(docs["id"], docs["text"])
    starts = _survivors(words, answers, lengths, buckets)[0]
    edges = np.zeros(len(words.hashes) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths[-1], -1)
    keep = np.cumsum(edges[:-1]) == 0
    kept, removed, end = [], [], 0
    for text, count in zip(words.texts, words.counts):
        mask, end = keep[end : end + count], end + count
        kept.append(b" ".join(compress((text.as_py() or "").encode().split(), mask.tolist())).decode())
        removed.append(int(count - mask.sum()))
    return pa.table(
        {
            "id": docs["id"].cast(pa.int64()),
            "n_words": pa.array(words.counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_text": pa.array(kept, pa.string()),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    group_bytes: int = 4 << 20,
    bucket_bytes: int = 32 << 20,
    digest: bool = False,
) -> DataFrame:
    """Per document: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are separated by ASCII white space and compared exactly. Windows are judged on the input,
    not on what other removals leave. A null text has no words; texts shorter than a window are kept
    whole. Documents with the same id do not make each other's words repeats; a null id counts as
    larger than every other. Other columns are ignored, whatever their names. ``group_bytes`` is the
    text one Python call holds, ``bucket_bytes`` the text whose hashes one comparing task holds. With
    ``digest`` the text is replaced by ``kept_sha256``, the SHA-256 of its UTF-8 form.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = size // group_bytes + 1, int(size // bucket_bytes) + 1
    lengths = level_lengths(window_words)
    groups = own.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))).groupBy("part")

    def first_ask(key, table):
        return _ask(key[0].as_py(), table, {}, lengths, buckets)

    def next_ask(key, table, found):
        return _ask(key[0].as_py(), table, _answers(found), lengths, buckets)

    def matcher(level: int):
        return lambda table: _match(table, level, level == len(lengths) - 1)

    answers = None
    for level in range(len(lengths)):
        if answers is None:
            sent = groups.applyInArrow(first_ask, _SENT)
        else:
            sent = groups.cogroup(answers.groupBy("part")).applyInArrow(next_ask, _SENT)
        found = sent.groupBy("bucket").applyInArrow(matcher(level), _ANSWERS)
        answers = found if answers is None else answers.unionByName(found)

    def finish(table, found):
        out = _clean(table, _answers(found), lengths, buckets)
        if digest:
            sums = [hashlib.sha256(t.as_py().encode()).hexdigest() for t in out["kept_text"]]
            out = out.drop_columns(["kept_text"]).append_column("kept_sha256", pa.array(sums, pa.string()))
        return out

    text = "kept_sha256" if digest else "kept_text"
    cleaned = groups.cogroup(answers.groupBy("part")).applyInArrow(
        finish, f"id long, n_words long, n_removed long, {text} string"
    )
    return cleaned.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeats of earlier documents, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), digest=True)
