"""How users come back: sessions of activity, and retention by the day they were first seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.metrics import utc_date


def with_known_time(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Events but for those stored at the epoch, which stands for a missing time."""
    return events.where(F.col(time_col) != F.timestamp_seconds(F.lit(0)))


def user_sessions(events: DataFrame, gap_minutes: int = 30, time_col: str = "timestamp") -> DataFrame:
    """Each user's visits, split where the user was inactive for more than ``gap_minutes``.

    Events of one user inside one slot of ``gap_minutes`` can never be split, so events are first
    reduced to one row per user, slot and page, with a map-side pass. Only slots are then put in order
    per user, and their number follows the time span, not how active the user is.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.unix_micros(F.col(time_col))
    slot = F.floor(at / F.lit(gap)).cast("long")
    pages = with_known_time(events, time_col).groupBy("user_id", slot.alias("slot"), "page_url").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n")
    )
    slots = pages.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    begun = slots.select("user_id", "slot", F.when(starts, F.col("first")).alias("begun"))
    session = F.last("begun", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = pages.join(begun.select("user_id", "slot", session.alias("session")), ["user_id", "slot"])
    visits = placed.groupBy("user_id", "session", "page_url").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
    return visits.groupBy("user_id", "session").agg(
        F.max("last").alias("last"), F.sum("n").alias("events"), F.count(F.lit(1)).alias("pages")
    ).select(
        "user_id",
        F.timestamp_micros("session").alias("session_start"),
        F.timestamp_micros("last").alias("session_end"),
        "events",
        "pages",
    )


def user_retention(events: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Of the users first seen on a day, how many were active on each later day.

    A user's active days are gathered as a set, one entry per day at most, so the events are shuffled
    once and a very active user stays small.
    """
    days = with_known_time(events, time_col).groupBy("user_id").agg(F.collect_set(utc_date(time_col)).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    counted = active.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    first_day = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counted.select("cohort_date", "days_later", first_day.alias("cohort_users"), "active_users")
