"""Data-quality and reconciliation reports over decoded messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.config import REJECT_CODES, WINDOW_MINUTES
from clickpulse.operators.metrics import utc_date

def _one():
    return F.lit(1)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def window_count_reconciliation(valid: DataFrame, minutes: int = WINDOW_MINUTES, time_col: str = "record_ts") -> DataFrame:
    """Per country: valid messages, the sum of its window counts, and how many windows it has.

    Input: one row per valid message with ``country`` and ``time_col``. One aggregation over the
    grouping sets (country, window) and (country) yields both the per-window counts and the
    per-country total, so the topic is read, decoded and shuffled once while the total is still
    counted apart from the windows.
    """
    window_start = F.window(F.col(time_col), f"{int(minutes)} minutes").start
    keyed = valid.select("country", window_start.alias("window_start"))
    rolled = keyed.groupingSets([["country", "window_start"], ["country"]], "country", "window_start").agg(
        F.count(_one()).alias("n"), F.grouping_id().alias("level")
    )
    per_country = rolled.groupBy("country").agg(
        F.sum(F.when(F.col("level") == 1, F.col("n"))).alias("valid_events"),
        F.sum(F.when(F.col("level") == 0, F.col("n"))).alias("window_count_sum"),
        F.count(F.when(F.col("level") == 0, _one())).alias("windows"),
    )
    return per_country.select(
        "country",
        F.col("valid_events").cast("bigint").alias("valid_events"),
        F.coalesce(F.col("window_count_sum"), F.lit(0)).cast("bigint").alias("window_count_sum"),
        F.col("windows").cast("bigint").alias("windows"),
    )


def keyed_record_audit(valid: DataFrame) -> DataFrame:
    """Per country: valid messages and those that arrived with a record key ('' counts as a key)."""
    out = valid.groupBy("country").agg(
        F.count(_one()).alias("valid_messages"), F.count("record_key").alias("keyed")
    )
    return out.withColumn("keyed_share", F.col("keyed") / F.col("valid_messages"))


def daily_quality_summary(messages: DataFrame) -> DataFrame:
    """Per UTC day of broker time: messages, valid, and one count per reject code."""
    code = F.col("error_code")
    return messages.groupBy(utc_date("record_ts").alias("record_date")).agg(
        F.count(_one()).alias("messages"),
        _count_if(code.isNull()).alias("valid"),
        *[_count_if(code == c).alias(c) for c in REJECT_CODES],
    )


def ingest_reconciliation(timed: DataFrame) -> DataFrame:
    """Per source partition: rows read, distinct messages, copies, valid, rejected, set aside, loaded.

    Input: decoded, validated, timed rows, copies included. The first aggregation collapses each
    message (map-side first, so a message copied many times never forms a hot key); the second
    sums per partition.
    """
    per_message = timed.groupBy("src_partition", "src_offset").agg(
        F.count(_one()).alias("copies"),
        F.first("is_valid").alias("is_valid"),
        F.first("ts_broken").alias("ts_broken"),
    )
    out = per_message.groupBy("src_partition").agg(
        F.sum("copies").alias("rows"),
        F.count(_one()).alias("messages"),
        _count_if(F.col("is_valid")).alias("valid"),
        _count_if(~F.col("is_valid")).alias("rejected"),
        _count_if(F.col("is_valid") & F.col("ts_broken")).alias("broken_timestamp"),
    )
    return out.select(
        "src_partition",
        "rows",
        "messages",
        (F.col("rows") - F.col("messages")).alias("repeated_copies"),
        "valid",
        "rejected",
        "broken_timestamp",
        (F.col("valid") - F.col("broken_timestamp")).alias("loaded"),
    )


def late_event_report(timed_valid: DataFrame, window_minutes: int = WINDOW_MINUTES, grace_seconds: int = 86100) -> DataFrame:
    """Per UTC day of broker time and country: events, late ones, and the largest delay.

    Delay is whole seconds of broker time minus the payload time; ``late_window`` counts delays
    beyond one window, ``late_grace`` beyond the rate window's grace period.
    """
    delay = F.unix_seconds(F.col("record_ts")) - F.unix_seconds(F.col("event_ts"))
    rows = timed_valid.select(utc_date("record_ts").alias("record_date"), "country", delay.alias("delay"))
    return rows.groupBy("record_date", "country").agg(
        F.count(_one()).alias("events"),
        _count_if(F.col("delay") > window_minutes * 60).alias("late_window"),
        _count_if(F.col("delay") > grace_seconds).alias("late_grace"),
        F.max("delay").alias("max_delay_seconds"),
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payload texts found at two or more distinct messages, with their first and last broker time.

    Input: one row per message with ``value`` and ``record_ts``. Grouping by the exact text keeps
    the result exact; the partial aggregation collapses a payload repeated many times inside each
    task before the shuffle.
    """
    grouped = messages.groupBy("value").agg(
        F.count(_one()).alias("messages"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    return grouped.where(F.col("messages") >= 2)


def schema_version_mix(flags: DataFrame) -> DataFrame:
    """Per UTC day of broker time: messages, decoded, and decoded ones with newer or unknown fields."""
    decoded = ~F.col("malformed")
    return flags.groupBy(utc_date("record_ts").alias("record_date")).agg(
        F.count(_one()).alias("messages"),
        _count_if(decoded).alias("decoded"),
        _count_if(decoded & F.col("has_device_type")).alias("with_device_type"),
        _count_if(decoded & F.col("has_other_fields")).alias("with_other_fields"),
    )


def rejected_country_values(validated: DataFrame) -> DataFrame:
    """Per exact country text of messages rejected for their country: messages and distinct users.

    Shows which spellings (lower case, spaces, ``GB``, unknown codes, missing) the allow-list turns
    away, to decide whether it should change. ``country`` is null when the payload had none.
    """
    rejected = validated.where(F.col("error_code") == F.lit("invalid_country"))
    return rejected.groupBy("country").agg(
        F.count(_one()).alias("messages"), F.countDistinct("user_id").alias("users")
    )
