"""The dead-letter topic: decoding stored rejects and the dead-letter chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clickpulse.functions.json import only_object, parse_objects
from clickpulse.functions.timestamps import parse_payload_time
from clickpulse.operators.decode import decode_events

DEAD_LETTER_MESSAGE_SCHEMA = StructType(
    [
        StructField("error_message", StringType()),
        StructField("raw_data", StringType()),
        StructField("timestamp", StringType()),
    ]
)


def decode_dead_letter_messages(messages: DataFrame) -> DataFrame:
    """Dead-letter messages with ``loaded`` and the typed fields.

    A message loads when it is one JSON object whose ``timestamp`` is missing or null (the epoch),
    9-10 digits of epoch seconds, or UTC date-time text. Missing texts become ''.
    """
    dl = F.col("_dl")
    rows = messages.select(
        "src_partition",
        "src_offset",
        "record_ts",
        F.explode(F.array(parse_objects(F.col("value"), DEAD_LETTER_MESSAGE_SCHEMA))).alias("_objects"),
    ).withColumn("_dl", only_object(F.col("_objects")))
    is_object = dl.isNotNull()
    ts = parse_payload_time(dl["timestamp"])
    return rows.select(
        "src_partition",
        "src_offset",
        "record_ts",
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        F.coalesce(is_object & ts.isNotNull(), F.lit(False)).alias("loaded"),
        F.when(is_object, F.coalesce(dl["error_message"], F.lit(""))).alias("error_message"),
        F.when(is_object, F.coalesce(dl["raw_data"], F.lit(""))).alias("raw_data"),
        F.when(is_object, ts).alias("timestamp"),
    )


def dead_letters_by_minute(dead_letters: DataFrame, grain: str = "minute") -> DataFrame:
    """One row per (minute, reason, payload) with the latest time of the group."""
    return dead_letters.groupBy(
        F.date_trunc(grain, F.col("timestamp")).alias("timestamp"), "error_message", "raw_data"
    ).agg(F.max("timestamp").alias("last_seen"))


def dead_letter_page(groups: DataFrame, page: int = 2, page_size: int = 50) -> DataFrame:
    """Page ``page`` (1-based) of the dead-letter chart, newest groups first, with positions.

    Only the first ``page * page_size`` groups are ever sorted: Spark takes them with a bounded
    top-k per task, so the sort never sees the whole table.
    """
    order = [F.col("last_seen").desc(), F.col("error_message").asc(), F.col("raw_data").asc()]
    top = groups.orderBy(*order).limit(page * page_size)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") > (page - 1) * page_size).select(
        "position", "timestamp", "error_message", "raw_data", "last_seen"
    )


def dead_letter_reason_trend(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per UTC day and reason."""
    return dead_letters.groupBy(F.to_date("timestamp").alias("event_date"), "error_message").agg(
        F.count(F.lit(1)).alias("dead_letters")
    )


def dead_letter_recovery(dead_letters: DataFrame, countries) -> DataFrame:
    """Per UTC day and reason: stored dead letters, and how many would pass against ``countries``.

    ``dead_letters`` holds loaded dead letters with ``raw_data``; each payload is decoded in the
    same pass and checked, so no join is needed. The older field listing never passes.
    """
    as_messages = dead_letters.select(
        "src_partition",
        "src_offset",
        "error_message",
        F.to_date("timestamp").alias("event_date"),
        F.col("raw_data").alias("value"),
    )
    decoded = decode_events(as_messages, keep=("src_partition", "src_offset", "error_message", "event_date", "value"))
    passes = ~F.col("malformed") & (F.col("user_id") > 0) & F.coalesce(F.col("country").isin(list(countries)), F.lit(False))
    return decoded.groupBy("event_date", "error_message").agg(
        F.count(F.lit(1)).alias("dead_letters"), F.count(F.when(passes, 1)).alias("recoverable")
    )
