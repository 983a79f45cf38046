"""Upserting rate messages into a current-rates table with one row per country and window.

The table is versioned (see ``clickpulse.sources.files``): each micro-batch reduces its messages
to one value per key, merges them with the previous version by taking the greater value, and
writes the result as a new version named after the batch. Taking the maximum makes the merge
idempotent and order-free: merging a batch twice, or batches in another order, gives the same
table, and a stored value is never lowered. The table has one row per country and five-minute
window, so its size follows the time span, not the message volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.rates import decode_rate_messages, latest_country_rates
from clickpulse.schemas import COUNTRY_RATE
from clickpulse.sources.files import current_version, version_path
from clickpulse.sources.topics import distinct_messages, read_topic_stream
from clickpulse.streaming.sinks import run_stream, write_batch_partition


def _version_name(batch_id: int) -> str:
    return f"{int(batch_id):012d}"


def read_current_rates(spark: SparkSession, table_root: str, before: str | None = None) -> DataFrame:
    path = current_version(spark, table_root, before)
    if path is None:
        return spark.createDataFrame([], COUNTRY_RATE)
    return spark.read.schema(COUNTRY_RATE).parquet(path)


def merge_rates(spark: SparkSession, updates: DataFrame, table_root: str, batch_id: int) -> None:
    """Merge loaded rate rows (``country, window_start, window_end, average_events``) as version ``batch_id``."""
    name = _version_name(batch_id)
    current = read_current_rates(spark, table_root, before=name)
    merged = latest_country_rates(current.unionByName(updates.select(*COUNTRY_RATE.fieldNames())))
    merged.write.mode("overwrite").parquet(version_path(table_root, name))


def start_rate_merge(
    spark: SparkSession,
    source: str | DataFrame,
    table_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    counts_path: str | None = None,
):
    """Merge the rate topic into the current-rates table, one new version per micro-batch.

    Broken messages are skipped, and counted per batch in ``counts_path`` when given; no de-duplication state is needed
    because a repeated message cannot change a maximum.
    """
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_rate_messages(batch)
        merge_rates(batch.sparkSession, latest_country_rates(decoded.where(F.col("loaded"))), table_root, batch_id)
        if counts_path:
            seen = distinct_messages(decoded, "loaded")
            counts = seen.agg(F.count_if("loaded").alias("merged"), F.count_if(~F.col("loaded")).alias("skipped"))
            write_batch_partition(counts, counts_path, batch_id)

    return run_stream(stream.writeStream.foreachBatch(process), checkpoint, trigger)
