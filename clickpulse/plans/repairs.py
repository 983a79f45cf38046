"""Jobs that mend stored tables: reprocessing a day, and recovering events that were rejected."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickpulse.config import EVENT_FIELDS, SERVED_COUNTRIES
from clickpulse.functions.text import parse_field_listing
from clickpulse.operators.dead_letters import decode_dead_letter_messages
from clickpulse.operators.decode import decode_events
from clickpulse.operators.metrics import dau_by_country
from clickpulse.operators.quality import dead_letter_records, event_table_rows
from clickpulse.plans.dead_letters import DEAD_LETTER_TOPIC
from clickpulse.plans.events import stored_events
from clickpulse.plans.messages import raw_messages, with_messages
from clickpulse.plans.tables import REPLAY_COUNTRIES
from clickpulse.schemas import DAU, EVENTS_TABLE
from clickpulse.session import new_run_dir, prepare_session
from clickpulse.sources.days import read_days, replace_day, write_all_days
from clickpulse.sources.files import committed_versions, version_path
from clickpulse.sources.tables import table_path
from clickpulse.sources.topics import distinct_messages, read_topic_dump
from clickpulse.streaming.ingest import route_messages, set_aside_path
from clickpulse.streaming.sinks import read_batch_table, write_batch_partition

_DATED_EVENTS = StructType([*EVENTS_TABLE.fields, StructField("event_date", DateType())])

# ---------------------------------------------------------------- one day again

# The day that the registered backfill reprocesses.
BACKFILL_DAY = dt.date(2025, 3, 15)


def _dated(events: DataFrame) -> DataFrame:
    return events.select(*EVENTS_TABLE.fieldNames(), F.to_date("timestamp").alias("event_date"))


def replace_day_from_topic(messages: DataFrame, events_root: str, dau_root: str, day: dt.date) -> None:
    """Replace one UTC day of the events and daily-active-users tables with what the raw topic holds of it.

    Both tables are kept by ``clickpulse.sources.days``. Run again, for instance after a failure between
    the two writes, it gives the same tables.
    """
    spark = messages.sparkSession
    replace_day(_dated(event_table_rows(route_messages(messages).where(F.col("is_valid")))), events_root, day)
    fresh = read_days(spark, events_root, _DATED_EVENTS).where(F.col("event_date") == F.lit(day))
    replace_day(dau_by_country(fresh), dau_root, day)


def backfill_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess 15 March 2025 from the raw topic; returns events and active users per day and country."""
    prepare_session(spark)
    run = new_run_dir(spark, "backfill")
    events_root, dau_root = f"{run}/events", f"{run}/daily_active_users"
    write_all_days(_dated(stored_events(spark, data_dir)), events_root)
    write_all_days(dau_by_country(stored_events(spark, data_dir)), dau_root)
    replace_day_from_topic(raw_messages(spark, data_dir), events_root, dau_root, BACKFILL_DAY)
    counts = read_days(spark, events_root, _DATED_EVENTS).groupBy("event_date", "country").agg(F.count("*").alias("events"))
    return counts.join(read_days(spark, dau_root, DAU), ["event_date", "country"])


BACKFILL_DAY_SQL = with_messages("""
, e AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, country, user_id FROM web_events
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) <> DATE '2025-03-15'
  UNION ALL
  SELECT CAST(event_ts AS DATE), country, user_id FROM mv
  WHERE is_valid AND NOT ts_broken AND CAST(event_ts AS DATE) = DATE '2025-03-15'
)
SELECT event_date, country, count(*) AS events, count(DISTINCT user_id) AS dau FROM e GROUP BY 1, 2
""")

# ---------------------------------------------------------------- rejected events


def _process(messages: DataFrame, root: str, attempt: int, countries: Iterable[str], dedupe: bool) -> None:
    """Write one attempt's events, then the dead letters that remain, which completes the attempt."""
    routed = route_messages(messages, dedupe, countries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = routed.where(F.col("is_valid"))
        write_batch_partition(event_table_rows(valid), f"{root}/events", attempt)
        aside = valid.where(F.col("ts_broken")).select("src_partition", "src_offset", "record_ts", "value")
        write_batch_partition(aside, set_aside_path(f"{root}/events"), attempt)
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        dead_letter_records(routed.where(~F.col("is_valid"))).write.parquet(version_path(f"{root}/dead_letters", stamp))
    finally:
        routed.unpersist()


def ingest_recoverably(messages: DataFrame, root: str, countries: Iterable[str] = SERVED_COUNTRIES) -> None:
    """Process raw messages into ``<root>/events`` and ``<root>/dead_letters``; ``root`` must be new."""
    _process(messages, root, 0, countries, dedupe=True)


def replay_rejects(spark: SparkSession, root: str, countries: Iterable[str]) -> None:
    """Process all dead letters under ``root`` once more, against ``countries``.

    Those that pass join the events table, and those that fail again are the new dead letters, so another
    replay adds nothing. An attempt that dies half way is repeated into the same partition.
    """
    versions = committed_versions(spark, f"{root}/dead_letters")
    rejects = spark.read.parquet(version_path(f"{root}/dead_letters", versions[-1]))
    again = rejects.select(
        F.lit(None).cast("string").alias("record_key"),
        F.col("raw_data").alias("value"),
        F.col("timestamp").alias("record_ts"),
        "src_partition",
        "src_offset",
    )
    _process(again, root, len(versions), countries, dedupe=False)


def read_recovered(spark: SparkSession, root: str) -> DataFrame:
    """The events table under ``root``, with ``recovered`` for events that a replay stored."""
    events = read_batch_table(spark, f"{root}/events", EVENTS_TABLE, keep_batch=True)
    return events.withColumn("recovered", F.col("batch_id") > 0).drop("batch_id")


def recover_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic, replay its rejects with GB allowed too, and return the events table."""
    prepare_session(spark)
    root = new_run_dir(spark, "recovery")
    ingest_recoverably(raw_messages(spark, data_dir), root)
    replay_rejects(spark, root, REPLAY_COUNTRIES)
    return read_recovered(spark, root)


RECOVER_REJECTED_EVENTS_SQL = with_messages("""
SELECT coalesce(event_type, '') AS event_type, user_id, coalesce(page_url, '') AS page_url,
       coalesce(button_id, '') AS button_id, event_ts AS "timestamp", country, device_type, NOT is_valid AS recovered
FROM mv
WHERE NOT malformed AND user_id > 0 AND country IN ('US', 'CA', 'UK', 'DE', 'FR', 'JP', 'GB') AND NOT ts_broken
""")


def write_listings_as_payloads(messages: DataFrame, path: str) -> tuple[int, int]:
    """Turn dead letters that hold a field listing back into raw-topic messages at ``path``.

    Returns how many listings were converted and how many could not be. Nothing is validated here: the
    processor does that when the messages are replayed. Partition ``p`` becomes ``-1 - p``, as in
    ``replay_dead_letters``, so no replayed message is taken for a copy of a raw one.
    """
    letters = decode_dead_letter_messages(messages).where(F.col("is_object") & F.startswith("raw_data", F.lit("Event(")))
    listed = distinct_messages(letters, "raw_data").select(
        "src_partition", "src_offset", F.explode(F.array(parse_field_listing(F.col("raw_data")))).alias("event")
    )
    seen = Observation("listings")
    observed = listed.observe(
        seen, F.count_if(F.col("event").isNotNull()).alias("converted"), F.count_if(F.col("event").isNull()).alias("failed")
    )
    payload = F.struct(*(F.col("event")[name].alias(name) for name in EVENT_FIELDS))
    observed.where(F.col("event").isNotNull()).select(
        F.lit(None).cast("string").alias("record_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
        F.current_timestamp().alias("record_ts"),
        (-1 - F.col("src_partition")).alias("src_partition"),
        "src_offset",
    ).write.parquet(path)
    return int(seen.get["converted"]), int(seen.get["failed"])


def convert_legacy_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old dead letters, stored as field listings, as event payloads ready for replay; returns their fields."""
    prepare_session(spark)
    run = new_run_dir(spark, "legacy-dead-letters")
    topic = read_topic_dump(spark, table_path(data_dir, DEAD_LETTER_TOPIC))
    counts = write_listings_as_payloads(topic, f"{run}/raw_replay")
    spark.createDataFrame([counts], "converted long, failed long").coalesce(1).write.parquet(f"{run}/counts")
    events = decode_events(read_topic_dump(spark, f"{run}/raw_replay"), keep=("src_partition", "src_offset"))
    return events.select(
        (-1 - F.col("src_partition")).alias("src_partition"),
        "src_offset",
        "event_type",
        "user_id",
        "page_url",
        "button_id",
        "device_type",
        "country",
        "timestamp",
    )


CONVERT_LEGACY_DEAD_LETTERS_SQL = r"""
WITH msgs AS (
  SELECT src_partition, src_offset, any_value(value) AS value FROM dead_letter_messages GROUP BY 1, 2
),
j AS (
  SELECT src_partition, src_offset,
    CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.raw_data') = 'VARCHAR'
         THEN json_extract_string(value, '$.raw_data') END AS raw
  FROM msgs
),
e AS (
  SELECT src_partition, src_offset, regexp_extract(raw,
    '(?s)^Event\(eventType=(.*?), userId=(.*?), pageUrl=(.*?), buttonId=(.*?), deviceType=(.*?), country=(.*?), timestamp=(.*)\)$',
    ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS x
  FROM j WHERE regexp_matches(raw,
    '(?s)^Event\(eventType=.*?, userId=(null|-?[0-9]+), pageUrl=.*?, buttonId=.*?, deviceType=.*?, country=.*?, timestamp=.*\)$')
)
SELECT src_partition, src_offset, nullif(x.a, 'null') AS event_type, TRY_CAST(nullif(x.b, 'null') AS BIGINT) AS user_id,
       nullif(x.c, 'null') AS page_url, nullif(x.d, 'null') AS button_id, nullif(x.e, 'null') AS device_type,
       nullif(x.f, 'null') AS country, nullif(x.g, 'null') AS "timestamp"
FROM e WHERE x.b = 'null' OR TRY_CAST(x.b AS BIGINT) IS NOT NULL
"""
