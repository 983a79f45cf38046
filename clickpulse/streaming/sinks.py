"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch twice (after a failure, or when a restart replays the last
batch), and writes to two tables are not atomic together. Each batch therefore writes only its
own ``batch_id=N`` partition with dynamic partition overwrite: a replay replaces exactly what the
first attempt wrote, so no row is lost or repeated. Batch ids restart with a new checkpoint, so
each output folder belongs to one checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.sources.files import path_exists

BATCH_COLUMN = "batch_id"

TopicWriter = Callable[[DataFrame, int], None]


def write_batch_partition(df: DataFrame, path: str, batch_id: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the ``batch_id`` partition of the table at ``path``, replacing any earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*extra_partitions, BATCH_COLUMN)
        .parquet(path)
    )


def publish_batch(messages: DataFrame, topic: str | TopicWriter, batch_id: int) -> None:
    """Publish a batch's messages: to its partition of a folder, or with a function of ``(messages, batch_id)``.

    A retried batch calls the function again, so a Kafka topic may receive a message twice.
    """
    if callable(topic):
        topic(messages, batch_id)
    else:
        write_batch_partition(messages, topic, batch_id)


def read_batch_table(spark: SparkSession, path: str, schema: StructType, keep_batch: bool = False) -> DataFrame:
    """Read a table written batch by batch; empty (with ``schema``) when no batch wrote rows."""
    full = StructType(list(schema.fields) + [StructField(BATCH_COLUMN, LongType())])
    if not path_exists(spark, path):
        df = spark.createDataFrame([], full)
    else:
        df = spark.read.schema(full).parquet(path)
    return df if keep_batch else df.drop(BATCH_COLUMN)


def run_stream(writer, checkpoint: str, trigger: dict | None = None, timeout_s: float | None = None):
    """Start a stream with a checkpoint and a trigger (default: process what is available, then stop)."""
    trigger = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if "availableNow" in trigger or "once" in trigger:
        query.awaitTermination(timeout_s)
    return query
