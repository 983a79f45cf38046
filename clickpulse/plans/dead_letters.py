"""Jobs over the dead-letter topic: the dead-letter chart, reason trend and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import dead_letters as dl
from clickpulse.session import prepare_session
from clickpulse.sources.tables import table_path
from clickpulse.sources.topics import distinct_messages, read_topic_dump

DEAD_LETTER_TOPIC = "dead_letter_messages"


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded dead-letter messages, one row per message (copies dropped)."""
    prepare_session(spark)
    decoded = dl.decode_dead_letter_messages(read_topic_dump(spark, table_path(data_dir, DEAD_LETTER_TOPIC)))
    return distinct_messages(decoded, "loaded", "error_message", "raw_data", "timestamp")


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded dead letters."""
    return dead_letter_messages(spark, data_dir).where(F.col("loaded")).drop("loaded")


def dead_letters_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects grouped by minute, reason and payload, with the latest time of each group."""
    return dl.dead_letters_by_minute(dead_letter_table(spark, data_dir))


def dead_letter_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 2 (positions 51-100) of the dead-letter chart, newest groups first."""
    return dl.dead_letter_page(dl.dead_letters_by_minute(dead_letter_table(spark, data_dir)), page=2, page_size=50)


def dead_letter_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters per UTC day and reason."""
    return dl.dead_letter_reason_trend(dead_letter_table(spark, data_dir))


# DuckDB reference for loading the dead-letter topic (CTE ``dlt``).
DEAD_LETTER_TABLE_SQL = """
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
    coalesce(json_extract_string(obj, '$.raw_data'), '') AS raw_data,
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
dlt AS (
  SELECT src_partition, src_offset, error_message, raw_data, ts AS "timestamp" FROM t WHERE ts IS NOT NULL
),
dm AS (
  SELECT date_trunc('minute', "timestamp") AS "timestamp", error_message, raw_data, max("timestamp") AS last_seen
  FROM dlt GROUP BY 1, 2, 3
)
"""

LOAD_DEAD_LETTER_TABLE_SQL = DEAD_LETTER_TABLE_SQL + "SELECT * FROM dlt"

DEAD_LETTERS_BY_MINUTE_SQL = DEAD_LETTER_TABLE_SQL + "SELECT * FROM dm"

DEAD_LETTER_PAGE_SQL = DEAD_LETTER_TABLE_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY last_seen DESC, error_message, raw_data) AS INTEGER) AS position,
         "timestamp", error_message, raw_data, last_seen
  FROM dm)
WHERE position BETWEEN 51 AND 100
"""

DEAD_LETTER_REASON_TREND_SQL = DEAD_LETTER_TABLE_SQL + """
SELECT CAST("timestamp" AS DATE) AS event_date, error_message, count(*) AS dead_letters FROM dlt GROUP BY 1, 2
"""
