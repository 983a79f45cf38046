"""Exact cross-batch de-duplication of topic messages with a store of seen message keys.

A message is ``(src_partition, src_offset)``. The store keeps each key once, under
``src_partition=P/block=B/batch_id=N`` where ``B`` is the offset divided by ``block_size``. A
micro-batch collapses its own copies, then anti-joins against the keys of only the blocks it
touches (a filter with their literal values, so the other blocks are never read), and records
its new keys in its own ``batch_id`` partition. A retried batch leaves out its own earlier keys,
so it finds the same new messages again. Unlike a watermark, this never drops a message for
arriving late, and a block holds at most ``block_size`` keys, so each check stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from clickpulse.sources.files import path_exists
from clickpulse.sources.topics import MESSAGE_KEY

# Offsets per key-store block.
KEY_BLOCK_SIZE = 1_000_000

_KEYS = StructType(
    [
        StructField("src_offset", LongType()),
        StructField("src_partition", IntegerType()),
        StructField("block", LongType()),
        StructField("batch_id", LongType()),
    ]
)


def unseen_messages(
    spark: SparkSession, batch: DataFrame, keys_path: str, batch_id: int, block_size: int = KEY_BLOCK_SIZE
) -> DataFrame:
    """The rows of ``batch`` whose message key no earlier batch recorded, one row per message.

    Copies are identical rows, so ``distinct`` collapses them inside the batch.
    """
    rows = batch.distinct().withColumn("_block", F.floor(F.col("src_offset") / F.lit(block_size)).cast("bigint"))
    if not path_exists(spark, keys_path):
        return rows.drop("_block")
    touched = rows.groupBy("src_partition").agg(F.collect_set("_block").alias("blocks")).collect()
    here = F.lit(False)
    for row in touched:  # one value per million offsets
        here = here | ((F.col("src_partition") == row["src_partition"]) & F.col("block").isin(row["blocks"]))
    stored = spark.read.schema(_KEYS).parquet(keys_path).where(here)
    earlier = stored.where(F.col("batch_id") != F.lit(int(batch_id))).select(*MESSAGE_KEY)
    return rows.join(earlier, MESSAGE_KEY, "left_anti").drop("_block")


def record_keys(new_messages: DataFrame, keys_path: str, batch_id: int, block_size: int = KEY_BLOCK_SIZE) -> None:
    """Record the keys of this batch's new messages in its own partitions of the key store."""
    keys = new_messages.select(
        "src_offset",
        "src_partition",
        F.floor(F.col("src_offset") / F.lit(block_size)).cast("bigint").alias("block"),
        F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
    )
    (
        keys.repartition("src_partition", "block")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("src_partition", "block", "batch_id")
        .parquet(keys_path)
    )
