"""The country-rate topic: decoding rate messages and reducing running updates to final values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickpulse.functions.json import only_object, parse_objects
from clickpulse.functions.timestamps import parse_utc_text

RATE_MESSAGE_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("window_start", StringType()),
        StructField("window_end", StringType()),
        StructField("average_events", DoubleType()),
    ]
)

RATE_KEY = ["country", "window_start"]


def decode_rate_messages(messages: DataFrame) -> DataFrame:
    """Rate messages with ``loaded`` and the typed rate fields.

    A message loads when it is one JSON object whose window bounds are UTC date-time text and whose
    ``average_events`` is a JSON number. ``country`` is kept as sent, '' when missing or null.
    """
    rate = F.col("_rate")
    rows = messages.select(
        "src_partition",
        "src_offset",
        "record_ts",
        F.explode(F.array(parse_objects(F.col("value"), RATE_MESSAGE_SCHEMA))).alias("_objects"),
    ).withColumn("_rate", only_object(F.col("_objects")))
    start = parse_utc_text(rate["window_start"])
    end = parse_utc_text(rate["window_end"])
    loaded = (
        rate.isNotNull()
        & start.isNotNull()
        & end.isNotNull()
        & rate["average_events"].isNotNull()
    )
    return rows.select(
        "src_partition",
        "src_offset",
        "record_ts",
        F.coalesce(loaded, F.lit(False)).alias("loaded"),
        F.coalesce(rate["country"], F.lit("")).alias("country"),
        start.alias("window_start"),
        end.alias("window_end"),
        rate["average_events"].alias("average_events"),
    )


def latest_country_rates(rate_log: DataFrame) -> DataFrame:
    """One final value per (country, window_start): the greatest update.

    Running counts only grow, so the greatest value is the last one even when an update was
    redelivered late or out of order; the reduction is also idempotent, so merging a batch twice
    changes nothing.
    """
    return rate_log.groupBy(*RATE_KEY).agg(
        F.max("window_end").alias("window_end"), F.max("average_events").alias("average_events")
    ).select("country", "window_start", "window_end", "average_events")


def country_rate_series(rates: DataFrame, grain: str = "minute") -> DataFrame:
    """Mean final rate per country at the given grain of window start (the line chart's input)."""
    return rates.groupBy(
        F.date_trunc(grain, F.col("window_start")).alias("window_start"), "country"
    ).agg(F.avg("average_events").alias("avg_events"))


def rate_update_lag(rate_log: DataFrame) -> DataFrame:
    """Per (country, window): how many updates it got and how long after it closed the last came.

    Input: loaded rate messages with the broker time ``record_ts``. ``seconds_after_close`` is
    the last update's broker time minus the window end, in whole seconds; a large value means the
    window's rate kept changing long after the window ended.
    """
    out = rate_log.groupBy(*RATE_KEY).agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("updates"),
        F.min("record_ts").alias("first_update"),
        F.max("record_ts").alias("last_update"),
        F.max("average_events").alias("final_average_events"),
    )
    lag = F.unix_seconds(F.col("last_update")) - F.unix_seconds(F.col("window_end"))
    return out.select(
        "country",
        "window_start",
        "window_end",
        "updates",
        "first_update",
        "last_update",
        lag.alias("seconds_after_close"),
        "final_average_events",
    )


def rate_update_anomalies(rate_log: DataFrame) -> DataFrame:
    """Per (country, window): updates that repeat or fall below an earlier value, in arrival order.

    A window's running count only grows, so an update equal to the best value seen before it is a
    redelivery or a no-op, and a lower one arrived out of order. Arrival order is broker time, then
    partition and offset. The window function partitions by (country, window), which holds only
    that window's few updates. Only windows with at least one such update are returned.
    """
    order = Window.partitionBy(*RATE_KEY).orderBy("record_ts", "src_partition", "src_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max("average_events").over(before)
    flagged = rate_log.select(
        *RATE_KEY,
        "average_events",
        (F.col("average_events") == best_before).alias("repeat"),
        (F.col("average_events") < best_before).alias("regression"),
    )
    out = flagged.groupBy(*RATE_KEY).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("repeat"), 1)).alias("repeats"),
        F.count(F.when(F.col("regression"), 1)).alias("regressions"),
        F.max("average_events").alias("final_average_events"),
    )
    return out.where((F.col("repeats") > 0) | (F.col("regressions") > 0))


def reconcile_rates(raw_rates: DataFrame, updates: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Rates counted from the raw topic beside those published, per country and window.

    Each source partition of the rate topic runs its own count of a window, so the greatest update of every
    partition is taken and these are added. Copies of a message change no maximum and need no removal.
    """
    parts = updates.groupBy(*RATE_KEY, "src_partition").agg(F.max("average_events").alias("rate"))
    topic = parts.groupBy(*RATE_KEY).agg(F.sum("rate").alias("topic_rate"))
    both = raw_rates.select(*RATE_KEY, F.col("average_events").alias("raw_rate")).join(topic, RATE_KEY, "full")
    near = F.coalesce(F.abs(F.col("raw_rate") - F.col("topic_rate")) < tolerance, F.lit(False))
    return both.select(*RATE_KEY, "raw_rate", "topic_rate", near.alias("matches"))
