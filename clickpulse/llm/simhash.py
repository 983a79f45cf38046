"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Candidate pairs come from anchor points. Of two fingerprints at most two bits apart, one 32-bit half
differs in at most one bit. Anchors for a half are the codewords of the (31, 26) Hamming code, which
covers every 31-bit word within one bit. A fingerprint lives at its nearest anchor, and is also sent
to every anchor within covering radius plus threshold, 1 + 1 bits; at most 16 of them. A near pair
therefore meets at the anchor where one of the two lives. Only distinct fingerprints take part, so a
large group of exact copies counts as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import read_table, stored

HASH_SEED = 42
MAX_BITS = 2


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    A to Z are lower-cased and words split at ASCII white space. Repeated shingles count each time.
    A text shorter than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashed = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(hashed, np.uint64, max(1, len(words) - shingle_words + 1))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        block = hashes[start : start + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """``id`` and ``bits``, the fingerprint as a signed 64-bit integer, for every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (fingerprint(t.as_py(), shingle_words) for t in batch["text"])
            bits = np.fromiter(values, np.uint64, batch.num_rows).view(np.int64)
            yield pa.record_batch({"id": batch["id"], "bits": pa.array(bits)})

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(hashed, "id long, bits long")


def _syndrome(half: np.ndarray) -> np.ndarray:
    """Hamming syndrome of the low 31 bits: the exclusive or of the places, from 1, of its set bits."""
    out = np.zeros(len(half), np.int64)
    for place in range(1, 32):
        out ^= ((half >> (place - 1)) & 1) * place
    return out


def _flip(half: np.ndarray, place: np.ndarray) -> np.ndarray:
    """``half`` with the bit at ``place`` flipped; place 0 flips nothing."""
    return half ^ np.where(place > 0, np.int64(1) << np.maximum(place - 1, 0), 0)


def anchors(bits: np.ndarray, near: bool) -> tuple[np.ndarray, np.ndarray]:
    """Anchor keys of fingerprints, as (row, key): where each lives, or all within two bits if ``near``."""
    rows, keys = [], []
    for side in (0, 1):
        half = (bits >> (32 * side)) & 0x7FFFFFFF
        place = _syndrome(half)
        found = [(np.arange(len(bits)), _flip(half, place))]
        if near:
            for first in range(1, 32):
                second = place ^ first  # flipping both places gives a codeword
                ok = np.flatnonzero((place > 0) & (first < second))
                found.append((ok, _flip(half[ok], second[ok]) ^ (1 << (first - 1))))
        for row, anchor in found:
            rows.append(row)
            keys.append(anchor * 2 + side)
    return np.concatenate(rows), np.concatenate(keys)


def near_links(nodes: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes (columns ``node`` and distinct ``bits``) at most two bits apart.

    The join is a merge join by hint: Spark takes the many anchor rows to be as few as the nodes, and would
    gather them in the driver to broadcast them.
    """

    def placed(near: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, key = anchors(batch["bits"].to_numpy(), near)
                yield pa.record_batch(
                    {"key": pa.array(key), "node": batch["node"].take(pa.array(row)), "bits": batch["bits"].take(pa.array(row))}
                )

        return run

    homes = nodes.mapInArrow(placed(False), "key long, node long, bits long")
    copies = nodes.mapInArrow(placed(True), "key long, node long, bits long")
    x, y = homes.alias("x"), copies.alias("y")
    close = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= MAX_BITS
    pairs = x.join(y.hint("merge"), (F.col("x.key") == F.col("y.key")) & (F.col("x.bits") < F.col("y.bits")) & close)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows are linked when their fingerprints differ in at most two bits; a component is everything
    reachable over links and is named by its smallest id. Null and empty texts have fingerprint zero
    and are linked like any other. Rows with a null id get the component of their fingerprint's other
    rows, or null if there are none. Repeated rows stay; ids that repeat with different texts are not
    supported. Other columns are ignored.
    """
    hashed = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(hashed.where("id is not null").groupBy("bits").agg(F.min("id").alias("node")), "nodes")
    components = connected_components(near_links(nodes))
    named = nodes.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    groups = stored(named, "groups")
    return hashed.join(groups, "bits", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document it is a near duplicate of, over any links."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
