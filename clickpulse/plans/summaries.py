"""Jobs that store small day summaries and answer from them alone.

The stored summaries can be replaced a day at a time when late events arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import summaries
from clickpulse.operators.users import with_known_time
from clickpulse.plans.events import stored_events
from clickpulse.plans.messages import timed_messages
from clickpulse.session import new_run_dir
from clickpulse.sources.days import read_days, write_all_days
from clickpulse.sources.topics import distinct_messages


def _stored_user_sketches(spark: SparkSession, events: DataFrame) -> DataFrame:
    root = new_run_dir(spark, "user-sketches")
    write_all_days(summaries.daily_user_sketches(events), root)
    return read_days(spark, root, summaries.USER_SKETCHES)


def active_users_over_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly active users per day and country, estimated from stored day sketches."""
    return summaries.users_over_spans(_stored_user_sketches(spark, with_known_time(stored_events(spark, data_dir))))


def shared_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two countries, the estimated users active in either and in both, from stored day sketches."""
    return summaries.shared_users(_stored_user_sketches(spark, stored_events(spark, data_dir)))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid events arrive, per day and so far, from stored day sketches."""
    timed = timed_messages(spark, data_dir).where(F.col("is_valid") & F.col("timestamp").isNotNull() & ~F.col("ts_broken"))
    delay = F.floor(F.unix_millis("record_ts") / 1000) - F.unix_seconds("event_ts")
    delays = distinct_messages(timed, F.to_date("record_ts").alias("record_date"), delay.alias("delay"))
    path = f"{new_run_dir(spark, 'delay-sketches')}/days"
    summaries.daily_delay_sketches(delays).write.parquet(path)
    return summaries.delay_quantiles(spark.read.parquet(path), {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999})


# Days of the registered look-up of active users.
CAMPAIGN_DAYS = (dt.date(2025, 3, 10), dt.date(2025, 3, 17), dt.date(2025, 3, 24))


def users_active_on_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on any of three campaign days, from a stored index of active users."""
    root = new_run_dir(spark, "active-users")
    write_all_days(summaries.daily_active_users(stored_events(spark, data_dir)), root)
    return summaries.users_on_days(read_days(spark, root, summaries.ACTIVE_USERS), CAMPAIGN_DAYS)


USERS_ACTIVE_ON_DAYS_SQL = """
SELECT user_id, CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS INTEGER) AS days_active,
       count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) = 3 AS on_all
FROM web_events
WHERE CAST(timezone('UTC', "timestamp") AS DATE) IN (DATE '2025-03-10', DATE '2025-03-17', DATE '2025-03-24')
GROUP BY user_id
"""
