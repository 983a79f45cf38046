"""Topic sources and sinks.

Every source yields the envelope: ``record_key, value, record_ts, src_partition, src_offset``.
A topic dump is a folder (or file) of Parquet with that schema; Kafka itself is read the same way
when its connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import ENVELOPE
from clickpulse.sources.files import stream_source_path

MESSAGE_KEY = ["src_partition", "src_offset"]


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump as a batch DataFrame, with the declared envelope schema."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic dump files (or one file) as a stream; new files are picked up as they land."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as envelope rows (needs the spark-sql-kafka connector on the classpath)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("record_ts"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    )


def distinct_messages(df: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per message ``(src_partition, src_offset)``, keeping the given columns.

    A message delivered twice appears as identical rows, and every column derived from a row is
    then identical too, so grouping on the message key plus the projected columns drops the copies.
    Grouping (rather than keeping the first of each column) keeps the aggregation hash-based with
    no string buffers; project first so the shuffle carries only what the caller needs. The
    map-side pass collapses copies inside each task, so a message copied many times never forms a
    hot key.
    """
    cols = [c for c in columns if not (isinstance(c, str) and c in MESSAGE_KEY)]
    return df.select(*MESSAGE_KEY, *cols).distinct()


def write_kafka_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``record_key, value`` rows to a Kafka topic (at-least-once, as Spark's Kafka sink is)."""
    (
        messages.select(F.col("record_key").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
