"""Mixing sources to target weights without repeating any source too often.

Capped water-filling: every source gets its weight's share of the wanted total, sources above their cap
(their size times the most epochs) are held there, and what they leave is shared by weight among the
others, until none is above. Documents are then repeated a whole number of times, and a seeded sample of
them once more, so that each source comes near its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import read_table, stored


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``, its part of ``share`` of all sizes.

    Each round asks the table for two sums, so any number of sources will do. A round can only hold more
    sources at their cap, and the last holds none anew.
    """
    cap = F.col("source_size") * F.lit(float(most_epochs))
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, held = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count_if(full).alias("held"),
            F.sum(F.when(full, cap)).alias("capped"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row["held"] == held or not row["weight"]:
            level = level if row["weight"] else float("inf")
            break
        held, level = row["held"], (total - (row["capped"] or 0.0)) / row["weight"]
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * F.lit(level))).otherwise(0.0)
    return sources.withColumn("target", target)


def _take(sizes: np.ndarray, order: np.ndarray, part: float) -> np.ndarray:
    """Which documents to take so that their sizes come near ``part`` of the sum.

    Size classes go from large to small, each in seeded order. What a class misses or exceeds of its part
    passes to the next, so the final gap is about the size of a small document.
    """
    taken, gap = np.zeros(len(sizes), bool), 0.0
    classes = np.frexp(sizes.astype(float))[1]
    ranked = np.lexsort((order, -classes))
    for own in np.split(ranked, np.flatnonzero(np.diff(classes[ranked])) + 1):
        gap += part * float(sizes[own].sum())
        for i in own.tolist():
            if sizes[i] <= 2 * gap:
                taken[i] = True
                gap -= float(sizes[i])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
    chunk_documents: int = 4_000,
) -> DataFrame:
    """Per document: id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``repeats``.

    ``weights`` has ``source`` and ``weight``; null is a source like any other, and a source without a
    weight gets nothing. Sources are cut into chunks of about ``chunk_documents`` by a hash of the id and
    each chunk takes its part, so a source of any size is sampled in parallel; only ids and sizes move.
    Null and empty texts have size zero. The same input and seed give the same mix; rows that share an id
    and a source are treated alike up to ties.
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")),
        "sizes",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weighted = sums.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    sources = stored(
        weighted.select("s.source", "source_size", "documents", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")),
        "sources",
    )
    plan = water_fill(sources, share, most_epochs).drop("weight").withColumnRenamed("source", "of")
    chunks = F.floor(F.col("documents") / chunk_documents).cast("long") + 1
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target",
        F.pmod(F.xxhash64("id", F.lit(seed)), chunks).alias("chunk"),
        F.xxhash64("id", F.lit(seed + 1)).alias("order"),
    )

    def sample(table):
        sizes = table["size"].to_numpy()
        total, target = table["source_size"][0].as_py(), table["target"][0].as_py()
        epochs = target / total if total else 0.0
        whole = int(epochs + 1e-9)
        order = np.lexsort((sizes, table["order"].to_numpy()))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        extra = _take(sizes, rank, max(0.0, epochs - whole))
        keep = table.select(["id", "source", "size", "source_size", "target"])
        return keep.append_column("repeats", pa.array(whole + extra.astype(np.int64) * (sizes > 0), pa.int64()))

    kind = sized.schema["id"].dataType.simpleString()
    source_kind = sized.schema["source"].dataType.simpleString()
    out = f"id {kind}, source {source_kind}, size long, source_size long, target double, repeats long"
    return rows.groupBy("source", "chunk").applyInArrow(sample, out).withColumnRenamed("id", id_col)


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """A weight per source, taken in turn from ``weights`` in code-point order of the names, null last.

    Ranks one row per source name.
    """
    names = docs.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_sources(docs, cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")
