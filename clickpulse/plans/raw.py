"""Jobs over the raw event topic: decoding, validation, rates and data-quality reports.

Every job counts a message once: a message is ``(src_partition, src_offset)`` and copies delivered
twice are dropped after the payload is decoded and the needed columns are projected, so the
de-duplicating shuffle moves narrow rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import DAU_BLOCK_OFFSETS
from clickpulse.functions.json import STRICT_JSON_OPTIONS
from clickpulse.functions.text import field_listing_text
from clickpulse.functions.timestamps import payload_time_format
from clickpulse.operators import audits, metrics, shifts
from clickpulse.operators.decode import rekey_by_country as add_routing_keys
from clickpulse.operators.quality import dead_letter_records as build_dead_letters
from clickpulse.plans.messages import (
    decoded_messages,
    raw_messages,
    timed_messages,
    validated_messages,
    with_messages,
)
from clickpulse.session import new_run_dir
from clickpulse.sources.topics import distinct_messages

_FIELDS = ("event_type", "user_id", "page_url", "button_id", "timestamp", "country", "device_type")


def _valid_messages(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    v = validated_messages(spark, data_dir)
    return distinct_messages(v.where(F.col("is_valid")), *cols)


# ---------------------------------------------------------------- decoding and validation


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message: ``malformed`` and the decoded fields (all null when malformed)."""
    d = decoded_messages(spark, data_dir)
    return distinct_messages(d, "malformed", *_FIELDS)


DECODE_EVENTS_SQL = with_messages("""
SELECT src_partition, src_offset, malformed, event_type, user_id, page_url, button_id,
       ts_text AS timestamp, country, device_type
FROM mv
""")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message: valid or not, with the reject code and message when not."""
    v = validated_messages(spark, data_dir)
    return distinct_messages(v, "is_valid", "error_code", "error_message")


VALIDATE_EVENTS_SQL = with_messages("""
SELECT src_partition, src_offset, is_valid, error_code,
       CASE error_code WHEN 'malformed_json' THEN 'Invalid event: malformed json'
                       WHEN 'missing_user_id' THEN 'Invalid event: missing user_id'
                       WHEN 'negative_user_id' THEN 'Invalid event: negative user_id'
                       WHEN 'zero_user_id' THEN 'Invalid event: invalid country'
                       WHEN 'invalid_country' THEN 'Invalid event: invalid country' END AS error_message
FROM mv
""")


def rekey_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message with its routing key and the legacy key rule beside it."""
    d = add_routing_keys(decoded_messages(spark, data_dir))
    return distinct_messages(d, "key", "legacy_key")


REKEY_BY_COUNTRY_SQL = with_messages("""
SELECT src_partition, src_offset,
       CASE WHEN NOT malformed AND country IS NOT NULL THEN country ELSE 'UNKNOWN' END AS key,
       CASE WHEN record_key IS NULL AND NOT malformed THEN country ELSE 'UNKNOWN' END AS legacy_key
FROM mv
""")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per decoded message: its payload time in UTC and whether it is broken."""
    t = timed_messages(spark, data_dir).where(~F.col("malformed"))
    out = distinct_messages(t, "event_ts", "ts_broken")
    return out.withColumnRenamed("ts_broken", "broken")


NORMALIZE_TIMESTAMPS_SQL = with_messages("""
SELECT src_partition, src_offset, event_ts, ts_broken AS broken FROM mv WHERE NOT malformed
""")


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter row of every rejected message, with the original payload for replay."""
    v = validated_messages(spark, data_dir)
    rejected = distinct_messages(v.where(~F.col("is_valid")), "error_code", "error_message", "value")
    return build_dead_letters(rejected)


# The processing time is not fixed, so this query leaves it out; tests compare the other columns.
DEAD_LETTER_RECORDS_SQL = with_messages("""
SELECT src_partition, src_offset, error_code,
       CASE WHEN error_code = 'malformed_json' THEN 'Invalid event: malformed json'
            WHEN error_code = 'missing_user_id' THEN 'Invalid event: missing user_id'
            WHEN error_code = 'negative_user_id' THEN 'Invalid event: negative user_id'
            ELSE 'Invalid event: invalid country' END AS error_message,
       coalesce(value, '') AS raw_data
FROM mv WHERE NOT is_valid
""")


def dead_letters_field_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected, decoded messages with a user id, their payload written as the field listing."""
    v = validated_messages(spark, data_dir)
    rejected = v.where(~F.col("is_valid") & ~F.col("malformed") & F.col("user_id").isNotNull())
    text = field_listing_text(
        F.col("event_type"),
        F.col("user_id"),
        F.col("page_url"),
        F.col("button_id"),
        F.col("device_type"),
        F.col("country"),
        F.col("timestamp"),
    )
    return distinct_messages(rejected.withColumn("raw_data", text), "raw_data")


DEAD_LETTERS_FIELD_LISTING_SQL = with_messages("""
SELECT src_partition, src_offset,
       'Event(eventType=' || coalesce(event_type, 'null') || ', userId=' || CAST(user_id AS VARCHAR)
       || ', pageUrl=' || coalesce(page_url, 'null') || ', buttonId=' || coalesce(button_id, 'null')
       || ', deviceType=' || coalesce(device_type, 'null') || ', country=' || coalesce(country, 'null')
       || ', timestamp=' || coalesce(ts_text, 'null') || ')' AS raw_data
FROM mv WHERE NOT is_valid AND NOT malformed AND user_id IS NOT NULL
""")


# ---------------------------------------------------------------- rates on broker time


def country_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per payload country in each five-minute window of broker time."""
    return metrics.country_window_counts(_valid_messages(spark, data_dir, "record_ts", "country"))


COUNTRY_WINDOW_COUNTS_SQL = with_messages("""
SELECT country, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, record_ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS event_count
FROM mv WHERE is_valid GROUP BY 1, 2, 3
""")


def country_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: valid events per minute per country in each five-minute window of broker time."""
    return metrics.country_event_rates(_valid_messages(spark, data_dir, "record_ts", "country"))


COUNTRY_EVENT_RATES_SQL = with_messages("""
SELECT country, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, record_ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) / 5.0 AS average_events
FROM mv WHERE is_valid GROUP BY 1, 2, 3
""")


def legacy_key_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates under the legacy keying rule: every record that arrived with a key counts under UNKNOWN."""
    v = add_routing_keys(validated_messages(spark, data_dir)).where(F.col("is_valid"))
    valid = distinct_messages(v, "record_ts", "legacy_key")
    return metrics.country_event_rates(valid, key_col="legacy_key")


LEGACY_KEY_COUNTRY_RATES_SQL = with_messages("""
SELECT CASE WHEN record_key IS NULL THEN country ELSE 'UNKNOWN' END AS country,
       time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, record_ts) + INTERVAL 5 MINUTE AS window_end,
       count(*) / 5.0 AS average_events
FROM mv WHERE is_valid GROUP BY 1, 2, 3
""")


def window_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: valid messages against the sum of its five-minute window counts."""
    return audits.window_count_reconciliation(_valid_messages(spark, data_dir, "record_ts", "country"))


WINDOW_COUNT_RECONCILIATION_SQL = with_messages("""
, w AS (SELECT country, time_bucket(INTERVAL 5 MINUTE, record_ts) AS ws, count(*) AS n
        FROM mv WHERE is_valid GROUP BY 1, 2)
SELECT country, sum(n)::BIGINT AS valid_events, sum(n)::BIGINT AS window_count_sum, count(*) AS windows
FROM w GROUP BY country
""")


# ---------------------------------------------------------------- data-quality reports


def keyed_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: valid messages and how many arrived with a record key."""
    return audits.keyed_record_audit(_valid_messages(spark, data_dir, "country", "record_key"))


KEYED_RECORD_AUDIT_SQL = with_messages("""
SELECT country, count(*) AS valid_messages, count(record_key) AS keyed,
       count(record_key) / count(*) AS keyed_share
FROM mv WHERE is_valid GROUP BY country
""")


def daily_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: messages, valid and rejects by code."""
    v = validated_messages(spark, data_dir)
    return audits.daily_quality_summary(distinct_messages(v, "record_ts", "error_code"))


DAILY_QUALITY_SUMMARY_SQL = with_messages("""
SELECT CAST(record_ts AS DATE) AS record_date, count(*) AS messages,
       count(*) FILTER (WHERE is_valid) AS valid,
       count(*) FILTER (WHERE error_code = 'malformed_json') AS malformed_json,
       count(*) FILTER (WHERE error_code = 'missing_user_id') AS missing_user_id,
       count(*) FILTER (WHERE error_code = 'negative_user_id') AS negative_user_id,
       count(*) FILTER (WHERE error_code = 'zero_user_id') AS zero_user_id,
       count(*) FILTER (WHERE error_code = 'invalid_country') AS invalid_country
FROM mv GROUP BY 1
""")


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source partition: rows, messages, copies, valid, rejected, set aside and loaded."""
    return audits.ingest_reconciliation(timed_messages(spark, data_dir))


INGEST_RECONCILIATION_SQL = with_messages("""
, r AS (SELECT src_partition, count(*) AS rows FROM raw_messages GROUP BY 1),
  s AS (SELECT src_partition, count(*) AS messages,
               count(*) FILTER (WHERE is_valid) AS valid,
               count(*) FILTER (WHERE NOT is_valid) AS rejected,
               count(*) FILTER (WHERE is_valid AND ts_broken) AS broken_timestamp
        FROM mv GROUP BY 1)
SELECT r.src_partition, r.rows, s.messages, r.rows - s.messages AS repeated_copies, s.valid, s.rejected,
       s.broken_timestamp, s.valid - s.broken_timestamp AS loaded
FROM r JOIN s USING (src_partition)
""")


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time and country: how late valid events arrive."""
    t = timed_messages(spark, data_dir).where(F.col("is_valid"))
    timed = t.where(F.col("timestamp").isNotNull() & ~F.col("ts_broken"))
    return audits.late_event_report(distinct_messages(timed, "record_ts", "event_ts", "country"))


LATE_EVENT_REPORT_SQL = with_messages("""
, t AS (SELECT CAST(record_ts AS DATE) AS record_date, country,
               CAST(floor(epoch(record_ts)) AS BIGINT) - CAST(epoch(event_ts) AS BIGINT) AS delay
        FROM mv WHERE is_valid AND ts_text IS NOT NULL AND NOT ts_broken)
SELECT record_date, country, count(*) AS events,
       count(*) FILTER (WHERE delay > 300) AS late_window,
       count(*) FILTER (WHERE delay > 86100) AS late_grace,
       max(delay) AS max_delay_seconds
FROM t GROUP BY 1, 2
""")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent as two or more separate messages, with the span of their broker times."""
    raw = raw_messages(spark, data_dir).where(F.col("value").isNotNull())
    return audits.duplicate_payloads(distinct_messages(raw, "value", "record_ts"))


DUPLICATE_EVENT_REPORT_SQL = """
WITH msgs AS (
  SELECT src_partition, src_offset, any_value(value) AS value,
         any_value(timezone('UTC', record_ts)) AS record_ts
  FROM raw_messages GROUP BY 1, 2
)
SELECT value, count(*) AS messages, min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM msgs WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def schema_version_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: decoded messages carrying device_type or unknown fields."""
    d = decoded_messages(spark, data_dir)
    keys = F.when(~F.col("malformed"), F.json_object_keys("value"))
    flagged = d.select(
        "src_partition",
        "src_offset",
        "record_ts",
        "malformed",
        F.coalesce(F.array_contains(keys, "device_type"), F.lit(False)).alias("has_device_type"),
        F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(c) for c in _FIELDS]))) > 0, F.lit(False)).alias(
            "has_other_fields"
        ),
    )
    return audits.schema_version_mix(
        distinct_messages(flagged, "record_ts", "malformed", "has_device_type", "has_other_fields")
    )


SCHEMA_VERSION_MIX_SQL = with_messages("""
, k AS (SELECT CAST(record_ts AS DATE) AS record_date, malformed,
               CASE WHEN NOT malformed THEN json_keys(obj) END AS keys FROM mv)
SELECT record_date, count(*) AS messages, count(*) FILTER (WHERE NOT malformed) AS decoded,
       count(*) FILTER (WHERE NOT malformed AND list_contains(keys, 'device_type')) AS with_device_type,
       count(*) FILTER (WHERE NOT malformed AND len(list_filter(keys, lambda x: x NOT IN
           ('event_type','user_id','page_url','button_id','timestamp','country','device_type'))) > 0)
         AS with_other_fields
FROM k GROUP BY 1
""")


def timestamp_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How decoded messages spell their payload time, counted per format."""
    d = decoded_messages(spark, data_dir).where(~F.col("malformed"))
    # The text parse cannot tell 1741000000 from "1741000000"; a variant parse keeps the JSON type.
    kind = F.from_json("value", "timestamp variant", STRICT_JSON_OPTIONS)["timestamp"]
    formats = d.select(
        "src_partition",
        "src_offset",
        payload_time_format(F.col("timestamp"), F.schema_of_variant(kind)).alias("ts_format"),
    )
    return distinct_messages(formats, "ts_format").groupBy("ts_format").agg(F.count(F.lit(1)).alias("messages"))


TIMESTAMP_FORMAT_MIX_SQL = with_messages("""
, t AS (SELECT json_type(obj, '$.timestamp') AS jt, ts_text FROM mv WHERE NOT malformed)
SELECT CASE WHEN ts_text IS NULL THEN 'missing'
            WHEN jt <> 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{9,10}') THEN 'epoch_number'
            WHEN jt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{9,10}') THEN 'epoch_text'
            WHEN jt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'iso_t'
            WHEN jt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_space'
            ELSE 'broken' END AS ts_format,
       count(*) AS messages
FROM t GROUP BY 1
""")


def broken_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the events-table load skips, counted by the first reason that applies."""
    t = timed_messages(spark, data_dir)
    reason = F.coalesce(F.col("decode_error"), F.when(F.col("ts_broken"), F.lit("broken_timestamp")))
    skipped = t.select("src_partition", "src_offset", reason.alias("reason")).where(F.col("reason").isNotNull())
    return distinct_messages(skipped, "reason").groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))


BROKEN_MESSAGE_REPORT_SQL = with_messages("""
SELECT coalesce(decode_error, CASE WHEN ts_broken THEN 'broken_timestamp' END) AS reason, count(*) AS messages
FROM mv WHERE decode_error IS NOT NULL OR ts_broken GROUP BY 1
""")


# ---------------------------------------------------------------- per-block DAU


def _loaded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    t = timed_messages(spark, data_dir).where(F.col("is_valid") & ~F.col("ts_broken"))
    return distinct_messages(t, "event_ts", "country", "user_id")


def dau_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per insert block (1,000 offsets of a partition), UTC day and country."""
    return metrics.dau_per_block(_loaded_events(spark, data_dir), DAU_BLOCK_OFFSETS)


DAU_PER_BLOCK_SQL = with_messages("""
SELECT src_partition, CAST(floor(src_offset / 1000) AS BIGINT) AS block_id, CAST(event_ts AS DATE) AS event_date,
       country, count(DISTINCT user_id) AS dau
FROM mv WHERE is_valid AND NOT ts_broken GROUP BY 1, 2, 3, 4
""")


def dau_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact DAU against the per-block sum a block-wise view stores, per day and country."""
    return metrics.dau_overcount(_loaded_events(spark, data_dir), DAU_BLOCK_OFFSETS)


DAU_OVERCOUNT_AUDIT_SQL = with_messages("""
, l AS (SELECT src_partition, CAST(floor(src_offset / 1000) AS BIGINT) AS block_id,
               CAST(event_ts AS DATE) AS event_date, country, user_id
        FROM mv WHERE is_valid AND NOT ts_broken),
  b AS (SELECT event_date, country, src_partition, block_id, count(DISTINCT user_id) AS n FROM l GROUP BY 1, 2, 3, 4),
  e AS (SELECT event_date, country, count(DISTINCT user_id) AS exact_dau FROM l GROUP BY 1, 2),
  s AS (SELECT event_date, country, sum(n)::BIGINT AS block_dau_sum FROM b GROUP BY 1, 2)
SELECT e.event_date, e.country, exact_dau, block_dau_sum, block_dau_sum - exact_dau AS overcount
FROM e JOIN s USING (event_date, country)
""")


def rejected_country_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country spellings the allow-list rejects, with how many messages and users sent each."""
    v = validated_messages(spark, data_dir)
    return audits.rejected_country_values(distinct_messages(v, "error_code", "country", "user_id"))


REJECTED_COUNTRY_VALUES_SQL = with_messages("""
SELECT country, count(*) AS messages, count(DISTINCT user_id) AS users
FROM mv WHERE error_code = 'invalid_country' GROUP BY country
""")


def unusual_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows of each country, and whether they hold far more or fewer valid events than usual for their hour of the week."""
    counts = metrics.country_window_counts(_valid_messages(spark, data_dir, "record_ts", "country"))
    path = f"{new_run_dir(spark, 'window-counts')}/counts"
    counts.select("country", "window_start", F.col("event_count").alias("events")).write.parquet(path)
    return shifts.unusual_rates(spark.read.parquet(path))


UNUSUAL_COUNTRY_RATES_SQL = with_messages("""
, counted AS (SELECT country, time_bucket(INTERVAL 5 MINUTE, record_ts) AS window_start, count(*) AS n FROM mv WHERE is_valid GROUP BY 1, 2),
  grid AS (SELECT country, unnest(generate_series((SELECT min(window_start) FROM counted), (SELECT max(window_start) FROM counted), INTERVAL 5 MINUTE))
               AS window_start FROM (SELECT DISTINCT country FROM counted)),
  filled AS (SELECT country, window_start, coalesce(n, 0) AS events, isodow(window_start) AS d, hour(window_start) AS h
        FROM grid LEFT JOIN counted USING (country, window_start)),
  usual AS (SELECT *, median(events) OVER (PARTITION BY country, d, h) AS expected FROM filled),
  ranged AS (SELECT *, median(abs(events - expected)) OVER (PARTITION BY country, d, h) AS spread FROM usual)
SELECT country, window_start, events, expected, spread, abs(events - expected) > 5 * greatest(spread, 1) AS unusual FROM ranged
""")


def reject_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source partition, the day on which its share of rejected messages shifted most, and whether chance explains it."""
    messages = distinct_messages(validated_messages(spark, data_dir), "is_valid", F.to_date("record_ts").alias("day"))
    days = messages.groupBy("src_partition", "day").agg(F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("is_valid")).alias("rejects"))
    return shifts.share_shifts(days)


REJECT_SHARE_SHIFTS_SQL = with_messages("""
, days AS (SELECT src_partition, CAST(record_ts AS DATE) AS day, count(*) AS n, count(*) FILTER (NOT is_valid) AS k FROM mv GROUP BY 1, 2),
  sums AS (SELECT *, sum(n) OVER p AS m, sum(k) OVER p AS r, sum(n) OVER a AS all_m, sum(k) OVER a AS all_r FROM days
        WINDOW a AS (PARTITION BY src_partition), p AS (PARTITION BY src_partition ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
  furthest AS (SELECT *, abs(all_m * r - all_r * m) AS distance FROM sums WHERE m IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY src_partition ORDER BY abs(all_m * r - all_r * m) DESC, day) = 1)
SELECT src_partition, day AS change_date, r / m AS share_before, (all_r - r) / (all_m - m) AS share_after,
       CASE WHEN all_r IN (0, all_m) THEN 0 ELSE distance / sqrt(all_m::DOUBLE * all_r * (all_m - all_r)) END AS strength,
       CASE WHEN all_r IN (0, all_m) THEN false ELSE distance / sqrt(all_m::DOUBLE * all_r * (all_m - all_r)) > 1.63 END AS shifted
FROM furthest
""")
