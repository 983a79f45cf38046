"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vector by a pseudo-rotation, three rounds of random sign flips and a fast
Hadamard transform, and files it under its nearest signed axis. A query also probes the next nearest
axes of every table. Within a bucket its candidates are compared by exact distance in blocks, and only
the best few of each block go on to the final ranking, so hashing decides which vectors are looked at
and never how they rank. Queries that find too few neighbours this way are compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import read_table, stored

_ROUNDS = 3


def _hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = vectors.shape
    step = 1
    while step < width:
        pairs = vectors.reshape(n, width // (2 * step), 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return vectors / np.sqrt(width)


def axes(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """For each vector and table, the ``probes`` nearest signed axes, nearest first, numbered across tables."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = np.zeros((len(vectors), width))
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # scaled first, so squares neither overflow nor vanish
    scaled = vectors / largest
    unit[:, : vectors.shape[1]] = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, _ROUNDS, width))
    out = np.empty((len(vectors), tables, min(probes, 2 * width)), np.int32)
    for table in range(tables):
        turned = unit
        for flips in signs[table]:
            turned = _hadamard(turned * flips)
        near = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")
        out[:, table] = near[:, : out.shape[2]] + table * 2 * width
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest rows of one block for each query, ties to the smaller id."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and rows.num_rows:
        ids, points, asked = rows["id"].to_numpy(), _matrix(rows["vector"]), _matrix(queries["vector"])
        order = np.argsort(ids, kind="stable")
        ids, points = ids[order], points[order]
        fresh = np.append(True, (ids[1:] != ids[:-1]) | (points[1:] != points[:-1]).any(axis=1))  # repeated rows count once
        ids, points = ids[fresh], points[fresh]
        for query, vector in zip(queries["id"].to_pylist(), asked):
            away = np.sqrt(np.square(points - vector).sum(axis=1))
            away[ids == query] = np.inf
            near = np.flatnonzero(away <= np.partition(away, min(k, len(away)) - 1)[min(k, len(away)) - 1])
            near = near[np.argsort(away[near], kind="stable")][:k]
            near = near[np.isfinite(away[near])]
            out["query_id"] += [query] * len(near)
            out["vec_id"] += ids[near].tolist()
            out["score"] += away[near].tolist()
    return pa.table(out, schema=pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    tables: int = 10,
    probes: int = 16,
    seed: int = 29,
    block_rows: int = 20_000,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double precision.

    Both tables have an id and a vector. Vectors that are null, empty, all zero or hold null or non-finite
    parts take no part, nor do rows with a null id; widths must agree. A query never finds its own id, and
    repeated rows count once. A bucket with more than ``block_rows`` rows, such as one of many equal
    vectors, is cut into blocks that are searched side by side. More tables and probes raise recall and cost. A query
    has fewer than ``k`` neighbours only if there are no more vectors.
    """

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return own.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    def filed(count: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                    found = axes(_matrix(batch["vector"]), tables, count, seed).reshape(batch.num_rows, -1)
                    row = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
                    yield pa.record_batch(
                        {"bucket": pa.array(found.ravel()), "id": batch["id"].take(row), "vector": batch["vector"].take(row)}
                    )

        return run

    schema = "bucket int, id long, vector array<double>"
    rows, asked = usable(vectors).mapInArrow(filed(1), schema), usable(queries).mapInArrow(filed(probes), schema)
    # One row per bucket: two for each dimension and table, whatever the number of vectors.
    blocks = rows.groupBy("bucket").agg((F.floor(F.count("*") / block_rows) + 1).cast("int").alias("blocks"))
    placed = rows.join(F.broadcast(blocks), "bucket").withColumn("block", F.pmod(F.hash("id"), "blocks")).drop("blocks")
    spread = asked.join(F.broadcast(blocks), "bucket").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def ranked(queries: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
        found = (
            queries.groupBy(*keys)
            .cogroup(rows.groupBy(*keys))
            .applyInArrow(lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
        )
        nearest = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return nearest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = stored(ranked(spread.drop("blocks"), placed, "bucket", "block").select("query_id", "rank", "vec_id", "score"), "neighbours")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = usable(queries).join(full, "id", "left_anti")
    if short.isEmpty():
        return near
    blocks = usable(vectors).count() // block_rows + 1
    dealt = usable(vectors).withColumn("block", F.pmod(F.hash("id"), F.lit(blocks)).cast("long"))
    sent = short.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    exact = ranked(sent, dealt, "block")
    kept = near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi")
    return kept.unionByName(exact).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
