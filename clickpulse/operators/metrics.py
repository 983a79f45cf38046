"""Counts, rates and distinct-user metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.config import DAU_BLOCK_OFFSETS, WINDOW_MINUTES


def _window(time_col: str, minutes: int) -> Column:
    return F.window(F.col(time_col), f"{int(minutes)} minutes")


def country_window_counts(
    valid: DataFrame,
    minutes: int = WINDOW_MINUTES,
    time_col: str = "record_ts",
    key_col: str = "country",
) -> DataFrame:
    """Rows per key in epoch-aligned tumbling windows ``[start, start + minutes)``.

    Output: ``country, window_start, window_end, event_count``; empty windows give no row. The
    partial count runs before the shuffle, so the exchange carries one row per window and key from
    each task whatever the skew of the keys.
    """
    counted = valid.groupBy(_window(time_col, minutes).alias("w"), F.col(key_col).alias("country")).count()
    return counted.select(
        "country",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("count").alias("event_count"),
    )


def country_event_rates(
    valid: DataFrame,
    minutes: int = WINDOW_MINUTES,
    time_col: str = "record_ts",
    key_col: str = "country",
) -> DataFrame:
    """Events per minute per key and window: the window count divided by its length in minutes.

    The newest window is divided by the full length too, even while it is still filling.
    """
    counts = country_window_counts(valid, minutes, time_col, key_col)
    return counts.select(
        "country",
        "window_start",
        "window_end",
        (F.col("event_count").cast("double") / F.lit(float(minutes))).alias("average_events"),
    )


def utc_date(col: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session is pinned to UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def dau_by_country(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Exact distinct users per UTC day and country.

    Spark plans the distinct count as two aggregations, the first keyed by
    ``(day, country, user)`` with a map-side pass, so a very active user is collapsed to one row per
    task before any shuffle.
    """
    return events.groupBy(utc_date(time_col).alias("event_date"), "country").agg(
        F.countDistinct("user_id").alias("dau")
    )


def dau_global(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Exact distinct users per UTC day over all countries (not the sum of the per-country counts)."""
    return events.groupBy(utc_date(time_col).alias("event_date")).agg(F.countDistinct("user_id").alias("dau"))


def approx_dau_by_country(events: DataFrame, rsd: float = 0.02, time_col: str = "timestamp") -> DataFrame:
    """Distinct users per day and country from a HyperLogLog++ sketch of fixed size."""
    return events.groupBy(utc_date(time_col).alias("event_date"), "country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate")
    )


def approx_dau_global(events: DataFrame, rsd: float = 0.02, time_col: str = "timestamp") -> DataFrame:
    """Distinct users per day over all countries from a HyperLogLog++ sketch of fixed size."""
    return events.groupBy(utc_date(time_col).alias("event_date")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau_estimate")
    )


def dau_per_block(events: DataFrame, block_offsets: int = DAU_BLOCK_OFFSETS, time_col: str = "event_ts") -> DataFrame:
    """Distinct users counted separately inside each insert block of events.

    A block is ``block_offsets`` consecutive offsets of one source partition. This is what a view
    that aggregates each inserted block on its own stores; summing it overcounts users seen in
    several blocks.
    """
    block_id = F.floor(F.col("src_offset") / F.lit(block_offsets)).cast("bigint")
    return events.groupBy(
        "src_partition", block_id.alias("block_id"), utc_date(time_col).alias("event_date"), "country"
    ).agg(F.countDistinct("user_id").alias("dau"))


def dau_overcount(events: DataFrame, block_offsets: int = DAU_BLOCK_OFFSETS, time_col: str = "event_ts") -> DataFrame:
    """Exact DAU beside the per-block sum, per day and country.

    The per-block sum equals, summed over users, the number of distinct blocks each user appears
    in, so both figures come from one aggregation keyed by (day, country, user).
    """
    block = F.struct("src_partition", F.floor(F.col("src_offset") / F.lit(block_offsets)).cast("bigint"))
    per_user = events.groupBy(utc_date(time_col).alias("event_date"), "country", "user_id").agg(
        F.countDistinct(block).alias("blocks")
    )
    out = per_user.groupBy("event_date", "country").agg(
        F.count(F.lit(1)).alias("exact_dau"), F.sum("blocks").alias("block_dau_sum")
    )
    return out.withColumn("overcount", F.col("block_dau_sum") - F.col("exact_dau"))


def dau_over_time(dau_rows: DataFrame) -> DataFrame:
    """Sum of stored DAU rows per day and country, as the DAU chart draws it."""
    return dau_rows.groupBy("event_date", "country").agg(F.sum("dau").alias("dau"))


def event_counts_by_country(events: DataFrame) -> DataFrame:
    """Rows per country."""
    return events.groupBy("country").agg(F.count(F.lit(1)).alias("event_count"))


def event_counts_by_country_minute(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Rows per country per minute of ``time_col``."""
    return events.groupBy(F.date_trunc("minute", F.col(time_col)).alias("window_start"), "country").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def page_visit_counts(events: DataFrame) -> DataFrame:
    """Rows per exact page_url; every event type counts as a visit."""
    return events.groupBy("page_url").agg(F.count(F.lit(1)).alias("event_count"))


def device_type_adoption(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC day: rows, rows carrying a device type, and their share."""
    out = events.groupBy(utc_date(time_col).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.count("device_type").alias("with_device_type")
    )
    return out.withColumn("share", F.col("with_device_type") / F.col("events"))


def normalized_page(page_url: Column) -> Column:
    """A page URL without case, surrounding spaces, query string or trailing slash ('/' stays '/')."""
    bare = F.lower(F.trim(F.regexp_replace(page_url, r"\?.*$", "")))
    return F.when(bare.rlike(r"^/+$"), F.lit("/")).otherwise(F.regexp_replace(bare, r"/+$", ""))


def page_variants(events: DataFrame) -> DataFrame:
    """Normalized pages whose visits are split over two or more spellings of the URL.

    Output: ``page``, ``variants`` (distinct spellings), ``visits`` (all rows) and
    ``top_variant_visits`` (rows of the most visited spelling).
    """
    per_spelling = events.groupBy(normalized_page(F.col("page_url")).alias("page"), "page_url").agg(
        F.count(F.lit(1)).alias("n")
    )
    out = per_spelling.groupBy("page").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("visits"),
        F.max("n").alias("top_variant_visits"),
    )
    return out.where(F.col("variants") >= 2)


def heavy_users(
    events: DataFrame, min_share: float = 0.01, times_mean: float = 3.0, time_col: str = "timestamp"
) -> DataFrame:
    """Per UTC day, users who sent at least ``min_share`` of that day's events and ``times_mean`` its mean per user.

    The second condition keeps ordinary users out on days with few events.

    Both sides are aggregates before they meet: user-day counts (partial counts collapse a very
    active user inside each task) and one total per day. The day totals hold one row per day of
    the span, so they are broadcast: a busy day cannot skew a shuffle join.
    """
    day = utc_date(time_col).alias("event_date")
    per_user = events.groupBy(day, "user_id").agg(F.count(F.lit(1)).alias("events"))
    per_day = per_user.groupBy("event_date").agg(F.sum("events").alias("day_events"), F.avg("events").alias("mean"))
    joined = per_user.join(F.broadcast(per_day), "event_date")
    share = F.col("events") / F.col("day_events")
    return joined.where((share >= F.lit(min_share)) & (F.col("events") >= F.lit(times_mean) * F.col("mean"))).select("event_date", "user_id", "events", share.alias("share"))
