"""Dashboard charts: rolling means, top pages and the event-type pie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def country_rolling_mean(series: DataFrame, periods: int = 7, min_periods: int = 1) -> DataFrame:
    """Trailing mean of ``avg_events`` over each country's own last ``periods`` points.

    Gaps in time do not count. The series is at minute grain, so a country's window partition
    holds at most one row per minute of the span, whatever the event volume.
    """
    w = Window.partitionBy("country").orderBy("window_start").rowsBetween(1 - periods, 0)
    mean = F.when(F.count("avg_events").over(w) >= min_periods, F.avg("avg_events").over(w))
    return series.select("window_start", "country", "avg_events", mean.alias("rolling_mean"))


def country_rolling_mean_shared_axis(series: DataFrame, periods: int = 7, min_periods: int = 1) -> DataFrame:
    """Trailing mean on a time axis shared by all countries, as a charting tool draws it.

    The axis is every distinct ``window_start`` of the series; a country's gap uses up periods.
    Each point is sent to the ``periods`` axis positions whose frame holds it (a fixed fan-out,
    no pairing of rows), then averaged per (country, position): no per-country partition and no
    grid of all times by all countries is built.
    """
    axis = axis_positions(series.select("window_start").distinct(), "window_start")
    points = series.join(axis, "window_start")
    spread = points.select(
        "country",
        "avg_events",
        F.explode(F.sequence(F.col("pos"), F.col("pos") + F.lit(periods - 1))).alias("pos"),
    )
    framed = spread.groupBy("country", "pos").agg(
        F.avg("avg_events").alias("rolling_mean"), F.count("avg_events").alias("n")
    )
    out = framed.where(F.col("n") >= min_periods).join(axis, "pos")
    return out.select("window_start", "country", "rolling_mean")


def axis_positions(times: DataFrame, time_col: str) -> DataFrame:
    """Number distinct times 1, 2, ... in time order without sorting them all in one task.

    Times are numbered inside each UTC day (one window partition per day, at most one row per
    distinct time of that day), and each day is offset by the count of times on earlier days; only
    the per-day counts (one row per day of the span) pass through a single task, and they are
    broadcast back.
    """
    day = F.to_date(F.col(time_col))
    dated = times.withColumn("_day", day)
    local = dated.withColumn("_local", F.row_number().over(Window.partitionBy("_day").orderBy(time_col)))
    per_day = dated.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(F.broadcast(offsets), "_day").select(time_col, (F.col("_offset") + F.col("_local")).alias("pos"))


def top_pages(page_counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most visited pages, ties to the smaller page_url (code-point order), ranked 1..k.

    Planned as a bounded top-k: each task keeps ``k`` rows, so the sort never sees the whole table.
    """
    order = [F.col("visit_count").desc(), F.col("page_url").asc()]
    top = page_counts.select("page_url", F.col("event_count").alias("visit_count")).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "page_url", "visit_count")


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Rows per event_type and each type's share of all rows (the shares sum to 1)."""
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    total = counts.agg(F.sum("event_count")).scalar()
    return counts.withColumn("share", F.col("event_count") / total)


def daily_top_pages(events: DataFrame, k: int = 5, buckets: int = 64, time_col: str = "timestamp") -> DataFrame:
    """The ``k`` most visited pages of each UTC day, ties to the smaller page_url, ranked 1..k.

    Ranking a day's pages in one window partition would put every distinct URL of the day (search
    URLs are nearly unique) into one task. Instead pages are first ranked inside (day, hash bucket
    of the URL), keeping ``k`` per bucket, and only those candidates are ranked per day. A page in a
    day's top ``k`` is in its bucket's top ``k``, so the result is exact.
    """
    counts = events.groupBy(F.to_date(F.col(time_col)).alias("event_date"), "page_url").agg(
        F.count(F.lit(1)).alias("visit_count")
    )
    order = [F.col("visit_count").desc(), F.col("page_url").asc()]
    bucket = F.pmod(F.xxhash64("page_url"), F.lit(buckets))
    in_bucket = Window.partitionBy("event_date", "_bucket").orderBy(*order)
    candidates = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_rank", F.row_number().over(in_bucket))
        .where(F.col("_rank") <= k)
    )
    in_day = Window.partitionBy("event_date").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(in_day).cast("int")).where(F.col("rank") <= k)
    return ranked.select("event_date", "rank", "page_url", "visit_count")
