"""Jobs that write tables and topics: the batch ingest, topic loads, publishing, layout jobs,
SQL datasets and the dashboard refresh. Outputs go to a fresh folder under the session's
``spark.checkpoint.dir``; each job returns what it wrote, read back."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from clickpulse.config import SERVED_COUNTRIES
from clickpulse.operators import dead_letters as dl
from clickpulse.operators import metrics, rates, reports
from clickpulse.operators.messages import dead_letter_messages, rate_messages, valid_event_messages
from clickpulse.operators.quality import replayable_events
from clickpulse.plans.dead_letters import DEAD_LETTER_TOPIC, dead_letter_table
from clickpulse.plans.events import DAU_TABLE, EVENTS_TABLE, stored_events
from clickpulse.plans.messages import RAW_TOPIC, validated_messages, with_messages
from clickpulse.plans.raw import country_event_rates
from clickpulse.plans.rates import RATE_TOPIC, rate_log
from clickpulse.schemas import DAU
from clickpulse.schemas import EVENTS_TABLE as EVENTS_SCHEMA
from clickpulse.session import new_run_dir, prepare_session, scratch_root
from clickpulse.sources.files import current_version, version_path
from clickpulse.sources.tables import read_dau_blocks, read_events_table, table_path, write_day_sorted, write_lookup_copy, write_search_copy
from clickpulse.sources.topics import distinct_messages, read_topic_dump
from clickpulse.streaming.ingest import ingest_topic_dump
from clickpulse.streaming.loads import LOADED_SCHEMAS, start_topic_load
from clickpulse.streaming.sinks import read_batch_table

_EVENT_COLUMNS = EVENTS_SCHEMA.fieldNames()


# ---------------------------------------------------------------- ingest and loads


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ingest of the raw topic dump; returns the events table it wrote."""
    prepare_session(spark)
    run = new_run_dir(spark, "ingest")
    ingest_topic_dump(spark, table_path(data_dir, RAW_TOPIC), f"{run}/events", f"{run}/dead_letters")
    return spark.read.parquet(f"{run}/events")


INGEST_RAW_EVENTS_SQL = with_messages("""
SELECT src_partition, src_offset, coalesce(event_type, '') AS event_type, user_id,
       coalesce(page_url, '') AS page_url, coalesce(button_id, '') AS button_id, event_ts AS "timestamp",
       country, device_type
FROM mv WHERE is_valid AND NOT ts_broken
""")


def _load(spark: SparkSession, data_dir: str, topic: str, kind: str) -> DataFrame:
    prepare_session(spark)
    run = new_run_dir(spark, f"load-{kind}")
    start_topic_load(
        spark, table_path(data_dir, topic), kind, f"{run}/table", f"{run}/checkpoint", counts_path=f"{run}/counts"
    )
    return read_batch_table(spark, f"{run}/table", LOADED_SCHEMAS[kind])


def load_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event topic into the events table without validation; broken messages are skipped."""
    return _load(spark, data_dir, RAW_TOPIC, "events")


LOAD_EVENTS_TABLE_SQL = with_messages("""
SELECT src_partition, src_offset, coalesce(event_type, '') AS event_type, coalesce(user_id, 0) AS user_id,
       coalesce(page_url, '') AS page_url, coalesce(button_id, '') AS button_id, event_ts AS "timestamp",
       coalesce(country, '') AS country, device_type
FROM mv WHERE NOT malformed AND NOT ts_broken
""")


def load_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the country-rate topic into the rate log, one row per update message."""
    return _load(spark, data_dir, RATE_TOPIC, "rates")


def load_dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dead-letter topic into the dead-letter table."""
    return _load(spark, data_dir, DEAD_LETTER_TOPIC, "dead_letters")


# ---------------------------------------------------------------- publishing to topics


def _publish(spark: SparkSession, messages: DataFrame, label: str) -> DataFrame:
    run = new_run_dir(spark, label)
    messages.write.parquet(f"{run}/topic")
    return spark.read.parquet(f"{run}/topic")


def publish_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events as JSON messages keyed by country, with all seven fields (nulls included)."""
    v = validated_messages(spark, data_dir).where(F.col("is_valid"))
    return _publish(spark, distinct_messages(valid_event_messages(v), "record_key", "value"), "publish-events")


def publish_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final five-minute rates as JSON messages keyed ``COUNTRY@window_start``."""
    return _publish(spark, rate_messages(country_event_rates(spark, data_dir)), "publish-rates")


def publish_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages as dead-letter JSON: reason, original payload and processing time."""
    v = validated_messages(spark, data_dir).where(~F.col("is_valid"))
    rejected = distinct_messages(v, "malformed", "country", "error_message", "value")
    return _publish(spark, dead_letter_messages(rejected), "publish-dead-letters")


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored dead letters that carry the original JSON against a widened country list.

    Only dead letters whose message is one JSON object with a ``raw_data`` that is itself one JSON
    object can be replayed; the older field listing cannot. The events that now pass are written
    back to a raw-topic folder as envelope rows for the normal processor, and returned. There a
    message of partition ``p`` gets partition ``-1 - p``: no topic partition is negative, so it is never
    taken for a copy of a raw message, and a second replay gives it the same identity again.
    """
    prepare_session(spark)
    stored = dl.decode_dead_letter_messages(read_topic_dump(spark, table_path(data_dir, DEAD_LETTER_TOPIC)))
    candidates = distinct_messages(stored.where(F.col("is_object")), "raw_data")
    passing = replayable_events(candidates, REPLAY_COUNTRIES, keep_payload=True)
    run = new_run_dir(spark, "replay")
    envelope = passing.select(
        F.lit(None).cast("string").alias("record_key"),
        "value",
        F.current_timestamp().alias("record_ts"),
        (-1 - F.col("src_partition")).alias("src_partition"),
        "src_offset",
    )
    envelope.write.parquet(f"{run}/raw_replay")
    written = read_topic_dump(spark, f"{run}/raw_replay").select(
        (-1 - F.col("src_partition")).alias("src_partition"), "src_offset", F.col("value").alias("raw_data")
    )
    return replayable_events(written, REPLAY_COUNTRIES)


def dead_letter_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and reason: stored dead letters, and how many would pass with GB allowed."""
    prepare_session(spark)
    stored = dl.decode_dead_letter_messages(read_topic_dump(spark, table_path(data_dir, DEAD_LETTER_TOPIC)))
    loaded = distinct_messages(stored.where(F.col("loaded")), "error_message", "raw_data", "timestamp")
    return dl.dead_letter_recovery(loaded, REPLAY_COUNTRIES)


# The served countries plus GB, which producers send for the United Kingdom.
REPLAY_COUNTRIES = (*SERVED_COUNTRIES, "GB")

DEAD_LETTER_RECOVERY_SQL = """
WITH msgs AS (
  SELECT src_partition, src_offset, any_value(value) AS value FROM dead_letter_messages GROUP BY 1, 2
),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM msgs
),
p AS (
  SELECT src_partition, src_offset,
    coalesce(json_extract_string(obj, '$.error_message'), '') AS error_message,
    coalesce(json_extract_string(obj, '$.raw_data'), '') AS raw,
    json_extract_string(obj, '$.timestamp') AS ts_text
  FROM j WHERE obj IS NOT NULL
),
t AS (
  SELECT *,
    CASE WHEN ts_text IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
         WHEN regexp_full_match(ts_text, '[0-9]{9,10}') THEN make_timestamp(CAST(ts_text AS BIGINT) * 1000000)
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM p
),
e AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS ev FROM t WHERE ts IS NOT NULL
),
d AS (
  SELECT *, json_extract_string(ev, '$.user_id') AS uid_text,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(ev, '$.user_id') AS DECIMAL(38,18))) AS BIGINT) AS uid,
         json_extract_string(ev, '$.country') AS country
  FROM e
)
SELECT CAST(ts AS DATE) AS event_date, error_message, count(*) AS dead_letters,
       count(*) FILTER (WHERE ev IS NOT NULL AND NOT (uid_text IS NOT NULL AND uid IS NULL) AND uid > 0
                        AND country IN ('US', 'CA', 'UK', 'DE', 'FR', 'JP', 'GB')) AS recoverable
FROM d GROUP BY 1, 2
"""

REPLAY_DEAD_LETTERS_SQL = """
WITH msgs AS (
  SELECT src_partition, src_offset, any_value(value) AS value FROM dead_letter_messages GROUP BY 1, 2
),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM msgs
),
r AS (
  SELECT src_partition, src_offset, json_extract_string(obj, '$.raw_data') AS raw FROM j WHERE obj IS NOT NULL
),
e AS (
  SELECT src_partition, src_offset, CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS ev
  FROM r
),
d AS (
  SELECT src_partition, src_offset,
         json_extract_string(ev, '$.user_id') AS uid_text,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(ev, '$.user_id') AS DECIMAL(38,18))) AS BIGINT) AS user_id,
         json_extract_string(ev, '$.country') AS country,
         json_extract_string(ev, '$.event_type') AS event_type,
         json_extract_string(ev, '$.page_url') AS page_url,
         json_extract_string(ev, '$.timestamp') AS "timestamp"
  FROM e WHERE ev IS NOT NULL
)
SELECT src_partition, src_offset, user_id, country, event_type, page_url, "timestamp"
FROM d WHERE NOT (uid_text IS NOT NULL AND user_id IS NULL) AND user_id > 0
  AND country IN ('US', 'CA', 'UK', 'DE', 'FR', 'JP', 'GB')
"""


# ---------------------------------------------------------------- layout jobs


def compact_table(spark: SparkSession, source_path: str, table_root: str) -> str:
    """Rewrite an events table split by UTC day and sorted by time, country and user.

    The rewrite goes to a new version folder; readers switch to it only once Spark has committed
    every file, so the old files stay in use until the new ones are complete. Returns the path.
    """
    prepare_session(spark)
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    target = version_path(table_root, version)
    write_day_sorted(read_events_table(spark, source_path), target)
    return target


def read_compacted(spark: SparkSession, table_root: str) -> DataFrame:
    """The current version of a compacted events table (seven columns plus ``event_date``)."""
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    schema = StructType(list(EVENTS_SCHEMA.fields) + [StructField("event_date", DateType())])
    return spark.read.schema(schema).parquet(path)


def current_copy(spark: SparkSession, source_path: str, kind: str, write: Callable[[DataFrame, str], None]) -> str:
    """Path of the ``kind`` copy of a table, written by ``write`` unless one of these very files exists.

    The copy's folder is named for the source's files, their sizes and their times, so a changed table
    gets a new copy.
    """
    files = spark.read.parquet(source_path).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    row = files.agg(F.count("*").alias("n"), F.hex(F.bit_xor(F.xxhash64(*files.columns))).alias("digest")).first()
    root = f"{scratch_root(spark)}/{kind}-{row['n']}-{row['digest']}"
    if current_version(spark, root) is None:
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        write(read_events_table(spark, source_path), version_path(root, version))
    return root


def compact_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the events table into a day-partitioned, time-sorted copy; returns it read back.

    A table that has not changed since keeps its copy, from which ``time_range_scan`` reads too.
    """
    return read_compacted(spark, compacted_events(spark, data_dir))


def compacted_events(spark: SparkSession, data_dir: str) -> str:
    """Where the compacted copy of the events table is, written if the table has changed."""
    prepare_session(spark)
    return current_copy(spark, table_path(data_dir, EVENTS_TABLE), "events-by-day", write_day_sorted)


COMPACT_EVENTS_TABLE_SQL = """
SELECT event_type, user_id, page_url, button_id, timezone('UTC', "timestamp") AS "timestamp", country, device_type,
       CAST(timezone('UTC', "timestamp") AS DATE) AS event_date
FROM web_events
"""


def events_in_range(compacted: DataFrame, country: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events of one country with ``start <= timestamp < end`` (naive datetimes are UTC).

    The day bounds prune partitions; the time bounds are pushed to the Parquet reader, where the
    sorted files' statistics skip row groups.
    """
    start_ts = F.to_timestamp(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
    end_ts = F.to_timestamp(F.lit(end.strftime("%Y-%m-%d %H:%M:%S")))
    first_day = start.date()
    last_day = (end - dt.timedelta(microseconds=1)).date()
    return compacted.where(
        (F.col("event_date") >= F.lit(first_day))
        & (F.col("event_date") <= F.lit(last_day))
        & (F.col("timestamp") >= start_ts)
        & (F.col("timestamp") < end_ts)
        & (F.col("country") == F.lit(country))
    ).select(*_EVENT_COLUMNS)


# Parameters of the registered time-range scan.
RANGE_COUNTRY = "DE"
RANGE_START = dt.datetime(2025, 3, 10)
RANGE_END = dt.datetime(2025, 3, 17)


def time_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """German events of 10-16 March 2025 read from the compacted copy, touching only those days."""
    return events_in_range(read_compacted(spark, compacted_events(spark, data_dir)), RANGE_COUNTRY, RANGE_START, RANGE_END)


TIME_RANGE_SCAN_SQL = """
SELECT event_type, user_id, page_url, button_id, timezone('UTC', "timestamp") AS "timestamp", country, device_type
FROM web_events
WHERE country = 'DE' AND timezone('UTC', "timestamp") >= TIMESTAMP '2025-03-10 00:00:00'
  AND timezone('UTC', "timestamp") < TIMESTAMP '2025-03-17 00:00:00'
"""

# Parameters of the registered point lookup.
LOOKUP_EVENT_TYPE = "button_click"
LOOKUP_PAGE_URL = "/page/1"


def skipping_index_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with one event type and page, answered from a copy laid out for such lookups."""
    prepare_session(spark)
    root = current_copy(spark, table_path(data_dir, EVENTS_TABLE), "events-by-page", write_lookup_copy)
    copy = read_events_table(spark, current_version(spark, root))
    return copy.where((F.col("event_type") == LOOKUP_EVENT_TYPE) & (F.col("page_url") == LOOKUP_PAGE_URL))


SKIPPING_INDEX_LOOKUP_SQL = """
SELECT event_type, user_id, page_url, button_id, timezone('UTC', "timestamp") AS "timestamp", country, device_type
FROM web_events WHERE event_type = 'button_click' AND page_url = '/page/1'
"""


# Searches answered from the one copy that serves pages, users and times alike.
SEARCHES = {
    "page": "page_url = '/page/2'",
    "user": "user_id = 100000000",
    "time": "timestamp >= TIMESTAMP '2025-03-12 14:00:00' AND timestamp < TIMESTAMP '2025-03-12 18:00:00'",
}


def lookup_by_page_user_or_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of a page, of a user and of a span of hours, each found in the same copy, most of which it skips."""
    prepare_session(spark)
    root = current_copy(spark, table_path(data_dir, EVENTS_TABLE), "events-for-search", write_search_copy)
    copy = read_events_table(spark, current_version(spark, root))
    found = [copy.where(condition).select(F.lit(name).alias("search"), "*") for name, condition in SEARCHES.items()]
    return functools.reduce(DataFrame.unionByName, found)


LOOKUP_BY_PAGE_USER_OR_TIME_SQL = """
WITH e AS (
  SELECT event_type, user_id, page_url, button_id, timezone('UTC', "timestamp") AS "timestamp", country, device_type FROM web_events
)
SELECT 'page' AS search, * FROM e WHERE page_url = '/page/2'
UNION ALL SELECT 'user', * FROM e WHERE user_id = 100000000
UNION ALL SELECT 'time', * FROM e
WHERE "timestamp" >= TIMESTAMP '2025-03-12 14:00:00' AND "timestamp" < TIMESTAMP '2025-03-12 18:00:00'
"""


# ---------------------------------------------------------------- SQL datasets and the dashboard

SQL_DATABASE = "clickstream"
_WAREHOUSE_CONF = "clickpulse.warehouse"


def register_datasets(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Create the four analytic tables if absent and expose them to SQL by name.

    Each data folder has a database of its own unless ``database`` names one; it becomes the current
    database, so the tables go by their bare names.

    ``events`` and ``daily_active_users_final`` are registered over the stored files as external
    tables with declared schemas, so nothing is copied; ``country_event_averages_raw`` and
    ``dlq_table`` are the rate and dead-letter topics loaded into managed tables. A table that
    already exists is left as it is, so a second run changes nothing. Returns each dataset with
    the row count a SQL query over it gives.
    """
    prepare_session(spark)
    database = database or f"{SQL_DATABASE}_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    warehouse = spark.conf.get(_WAREHOUSE_CONF, None)
    if not warehouse:
        warehouse = new_run_dir(spark, "warehouse")
        spark.conf.set(_WAREHOUSE_CONF, warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse}/{database}.db'")
    spark.catalog.setCurrentDatabase(database)
    external = {
        "events": (table_path(data_dir, EVENTS_TABLE), EVENTS_SCHEMA),
        "daily_active_users_final": (table_path(data_dir, DAU_TABLE), DAU),
    }
    loaded = {
        "country_event_averages_raw": lambda: rate_log(spark, data_dir).select(
            "country", "window_start", "window_end", "average_events"
        ),
        "dlq_table": lambda: dead_letter_table(spark, data_dir).select("error_message", "raw_data", "timestamp"),
    }
    for name, (path, schema) in external.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=schema)
    for name, build in loaded.items():
        if not spark.catalog.tableExists(f"{database}.{name}"):
            build().write.format("parquet").saveAsTable(f"{database}.{name}")
    names = ["events", "country_event_averages_raw", "dlq_table", "daily_active_users_final"]
    counts = [spark.sql(f"SELECT '{n}' AS dataset, count(*) AS row_count FROM {database}.{n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five dashboard charts from the stored tables in one run.

    Rate line (rolling mean of final rates), top pages, dead letters by minute, DAU line and the
    event-type pie are each written to their own folder; returns one row per chart with its row
    count and location.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "dashboard")
    events = stored_events(spark, data_dir)
    charts = {
        "rate_line": reports.country_rolling_mean(rates.country_rate_series(rates.latest_country_rates(rate_log(spark, data_dir)))),
        "top_pages": reports.top_pages(metrics.page_visit_counts(events), k=5),
        "dead_letters": dl.dead_letters_by_minute(dead_letter_table(spark, data_dir)),
        "dau_line": metrics.dau_over_time(read_dau_blocks(spark, table_path(data_dir, DAU_TABLE))),
        "event_types": reports.event_type_distribution(events),
    }
    summary = None
    for name, chart in charts.items():
        path = f"{run}/{name}"
        chart.write.parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("chart"), "row_count", F.lit(path).alias("location")
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


__all__ = [
    "compact_events_table",
    "dashboard_refresh",
    "ingest_raw_events",
    "load_dead_letter_table",
    "load_events_table",
    "load_rates_table",
    "publish_country_rates",
    "publish_dead_letters",
    "publish_valid_events",
    "register_datasets",
    "replay_dead_letters",
    "skipping_index_lookup",
    "time_range_scan",
]
