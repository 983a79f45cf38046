"""Shared first steps of the jobs over the raw event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.decode import ENVELOPE_COLUMNS, decode_events, normalize_timestamps
from clickpulse.operators.quality import validate_events
from clickpulse.session import prepare_session
from clickpulse.sources.tables import table_path
from clickpulse.sources.topics import read_topic_dump

RAW_TOPIC = "raw_messages"


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_topic_dump(spark, table_path(data_dir, RAW_TOPIC))


def decoded_messages(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    """Raw messages (copies included) with decoded fields."""
    return decode_events(raw_messages(spark, data_dir), keep)


def validated_messages(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    """Raw messages (copies included) decoded and validated."""
    return validate_events(decoded_messages(spark, data_dir, keep))


def timed_messages(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ENVELOPE_COLUMNS) -> DataFrame:
    """Decoded, validated, with the payload time parsed (``event_ts``, ``ts_broken``)."""
    return normalize_timestamps(validated_messages(spark, data_dir, keep))


# DuckDB reference for the shared steps: one row per message with its decoded fields, validity and
# payload time. Queries below build on it as the CTE ``m``.
DECODED_MESSAGES_SQL = """
msgs AS (
  SELECT src_partition, src_offset,
         any_value(record_key) AS record_key, any_value(value) AS value,
         any_value(timezone('UTC', record_ts)) AS record_ts
  FROM raw_messages GROUP BY src_partition, src_offset
),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN value END AS obj
  FROM msgs
),
u AS (
  SELECT *, json_extract_string(obj, '$.user_id') AS uid_text,
         TRY_CAST(trunc(TRY_CAST(json_extract_string(obj, '$.user_id') AS DECIMAL(38,18))) AS BIGINT) AS uid
  FROM j
),
d AS (
  SELECT src_partition, src_offset, record_key, value, record_ts, obj,
         CASE WHEN obj IS NULL THEN 'not_object'
              WHEN uid_text IS NOT NULL AND uid IS NULL THEN 'bad_user_id' END AS decode_error
  FROM u
),
f AS (
  SELECT d.*, decode_error IS NOT NULL AS malformed,
    CASE WHEN decode_error IS NULL THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(obj, '$.user_id') AS DECIMAL(38,18))) AS BIGINT) END AS user_id,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.event_type') END AS event_type,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.page_url') END AS page_url,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.button_id') END AS button_id,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.timestamp') END AS ts_text,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.country') END AS country,
    CASE WHEN decode_error IS NULL THEN json_extract_string(obj, '$.device_type') END AS device_type
  FROM d
),
m AS (
  SELECT f.*,
    CASE WHEN malformed THEN 'malformed_json'
         WHEN user_id IS NULL THEN 'missing_user_id'
         WHEN user_id < 0 THEN 'negative_user_id'
         WHEN user_id = 0 THEN 'zero_user_id'
         WHEN country IS NULL OR country NOT IN ('US','CA','UK','DE','FR','JP') THEN 'invalid_country'
    END AS error_code,
    CASE WHEN ts_text IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
         WHEN regexp_full_match(ts_text, '[0-9]{9,10}') THEN make_timestamp(CAST(ts_text AS BIGINT) * 1000000)
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')
    END AS event_ts
  FROM f
),
mv AS (
  SELECT m.*, error_code IS NULL AS is_valid, ts_text IS NOT NULL AND event_ts IS NULL AS ts_broken FROM m
)
"""


def with_messages(body: str) -> str:
    """Prefix a DuckDB query with the shared message CTEs (the query reads ``mv``)."""
    return "WITH " + DECODED_MESSAGES_SQL.strip() + "\n" + body.strip() + "\n"


# Columns of the decoded message table: one row per message with everything the reports use.
MESSAGE_TABLE_COLUMNS = (
    "src_partition",
    "src_offset",
    "record_key",
    "record_ts",
    "decode_error",
    "malformed",
    "event_type",
    "user_id",
    "page_url",
    "button_id",
    "timestamp",
    "country",
    "device_type",
    "error_code",
    "error_message",
    "is_valid",
    "event_ts",
    "ts_broken",
)


def write_message_table(spark: SparkSession, raw_path: str, out_path: str) -> None:
    """Decode, validate and time the raw topic once, and store one row per message by broker day.

    Each raw-topic report otherwise parses the payloads and shuffles the topic to drop copies on
    its own; reading this table instead, the reports skip both and read only the columns they use,
    pruning days they do not need. Payloads are kept only for rejects (for their dead letters).
    ``out_path`` must not exist yet.
    """
    prepare_session(spark)
    timed = normalize_timestamps(validate_events(decode_events(read_topic_dump(spark, raw_path))))
    rows = timed.select(
        *MESSAGE_TABLE_COLUMNS,
        F.when(~F.col("is_valid"), F.col("value")).alias("value"),
        F.to_date("record_ts").alias("record_date"),
    ).distinct()
    rows.write.mode("errorifexists").partitionBy("record_date").parquet(out_path)


def read_message_table(spark: SparkSession, path: str) -> DataFrame:
    """The decoded message table written by ``write_message_table``."""
    prepare_session(spark)
    return spark.read.parquet(path)
