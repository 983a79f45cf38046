"""Small summaries of each day that answer questions over many days without the events.

* User sketches hold a bounded sample of hashed user ids. They can be united and intersected, so distinct users over
  any days, or shared by two countries, are estimated from them alone.
* Delay sketches keep quantiles of how late events arrive, within a fixed rank error, and can be merged.
* The active-user index is a bitmap of user ids per day, which answers exactly who was active on given days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from clickpulse.operators.metrics import utc_date

# log2 of the hashes a user sketch keeps: a standard error of 0.8%, and exact below 16,384 users.
USER_SKETCH_BITS = 14
# Size of a delay sketch: a rank error of about 0.1%.
DELAY_SKETCH_SIZE = 4_000
# User ids per bitmap.
BITMAP_USERS = 32_768

USER_SKETCHES = StructType(
    [StructField("country", StringType()), StructField("users", BinaryType()), StructField("event_date", DateType())]
)
ACTIVE_USERS = StructType(
    [StructField("bucket", LongType()), StructField("users", BinaryType()), StructField("event_date", DateType())]
)


def daily_user_sketches(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """One sketch of the active users per UTC day and country."""
    return events.groupBy(utc_date(time_col).alias("event_date"), "country").agg(
        F.theta_sketch_agg("user_id", USER_SKETCH_BITS).alias("users")
    )


def users_over_spans(sketches: DataFrame, spans: Iterable[int] = (7, 28)) -> DataFrame:
    """Per day and country, the estimated distinct users of the last ``spans`` days, that day included.

    A window holds one country's sketches in order of day, so its size follows the time span and not the traffic.
    """
    days = Window.partitionBy("country").orderBy(F.unix_date("event_date"))

    def users(span: int) -> Column:
        united = F.theta_union_agg("users", USER_SKETCH_BITS).over(days.rangeBetween(1 - span, 0))
        return F.theta_sketch_estimate(united).cast("double").alias(f"users_{span}_days")

    return sketches.select("event_date", "country", *map(users, spans))


def shared_users(sketches: DataFrame) -> DataFrame:
    """For every two countries, the estimated users active in either and in both.

    Compares countries with each other, one row each.
    """
    whole = sketches.groupBy("country").agg(F.theta_union_agg("users", USER_SKETCH_BITS).alias("users"))
    a, b = (whole.select(F.col("country").alias(f"country_{k}"), F.col("users").alias(k)) for k in "ab")
    either, both = F.theta_union("a", "b", USER_SKETCH_BITS), F.theta_intersection("a", "b")
    return a.join(b, F.col("country_a") < F.col("country_b")).select(
        "country_a",
        "country_b",
        F.theta_sketch_estimate(either).cast("double").alias("either_users"),
        F.theta_sketch_estimate(both).cast("double").alias("shared_users"),
    )


def daily_delay_sketches(delays: DataFrame) -> DataFrame:
    """One quantile sketch per ``record_date`` of ``delay`` (whole seconds), and the number of events in it."""
    return delays.groupBy("record_date").agg(
        F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_bigint("delay", DELAY_SKETCH_SIZE).alias("delays")
    )


def delay_quantiles(sketches: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Quantiles of the delay per day (span ``day``) and over all days until then (span ``to_date``).

    ``shares`` names the columns. Only one row per day passes through the running merge.
    """
    until = Window.orderBy("record_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = sketches.select(
        "record_date",
        F.lit("to_date").alias("span"),
        F.sum("events").over(until).alias("events"),
        F.kll_merge_agg_bigint("delays", DELAY_SKETCH_SIZE).over(until).alias("delays"),
    )
    spans = sketches.select("record_date", F.lit("day").alias("span"), "events", "delays").unionByName(merged)
    found = F.kll_sketch_get_quantile_bigint("delays", F.array(*map(F.lit, shares.values())))
    quantiles = spans.withColumn("found", found)
    return quantiles.select("record_date", "span", "events", *(F.get("found", F.lit(i)).alias(n) for i, n in enumerate(shares)))


def daily_active_users(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """The active-user index: per UTC day, a bitmap for each range of 32,768 user ids with anyone active."""
    bucket = F.bitmap_bucket_number("user_id").alias("bucket")
    return events.groupBy(utc_date(time_col).alias("event_date"), bucket).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")
    )


def _count_days(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, bitmaps in zip(*(column.to_pylist() for column in batch.columns)):
            days = sum(np.unpackbits(np.frombuffer(b, np.uint8), bitorder="little").astype(np.int32) for b in bitmaps)
            active = np.flatnonzero(days)
            yield pa.record_batch({"user_id": active + ((bucket - 1) * BITMAP_USERS + 1), "days_active": days[active]})


def users_on_days(index: DataFrame, days: Iterable[dt.date]) -> DataFrame:
    """Users active on any of the days, on how many of them, and whether on all.

    Reads the bitmaps of those days alone. A task holds one id range's bitmap for each day at a time.
    """
    days = sorted(set(days))
    ranges = index.where(F.col("event_date").isin(days)).groupBy("bucket").agg(F.collect_list("users").alias("users"))
    counted = ranges.mapInArrow(_count_days, "user_id long, days_active int")
    return counted.withColumn("on_all", F.col("days_active") == len(days))
