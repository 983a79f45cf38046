"""Jobs over the country-rate topic: the rate log, final rates and the rolling-mean chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators import rates, reports
from clickpulse.plans.raw import COUNTRY_EVENT_RATES_SQL, country_event_rates
from clickpulse.session import prepare_session
from clickpulse.sources.tables import table_path
from clickpulse.sources.topics import distinct_messages, read_topic_dump

RATE_TOPIC = "rate_messages"
# What the processor published while it read the raw topic.
EMITTED_RATE_TOPIC = "emitted_rate_messages"


def rate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rate messages, one row per message (copies dropped)."""
    prepare_session(spark)
    decoded = rates.decode_rate_messages(read_topic_dump(spark, table_path(data_dir, RATE_TOPIC)))
    return distinct_messages(decoded, "loaded", "country", "window_start", "window_end", "average_events")


def rate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rate updates: every running update kept, one row per message."""
    return rate_messages(spark, data_dir).where(F.col("loaded")).drop("loaded")


def rate_update_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and window: updates received and how long after the window closed the last one came."""
    prepare_session(spark)
    decoded = rates.decode_rate_messages(read_topic_dump(spark, table_path(data_dir, RATE_TOPIC)))
    loaded = distinct_messages(
        decoded.where(F.col("loaded")), "record_ts", "country", "window_start", "window_end", "average_events"
    )
    return rates.rate_update_lag(loaded)


def rate_update_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate windows whose updates repeat or fall below an earlier value in arrival order."""
    prepare_session(spark)
    decoded = rates.decode_rate_messages(read_topic_dump(spark, table_path(data_dir, RATE_TOPIC)))
    loaded = distinct_messages(decoded.where(F.col("loaded")), "record_ts", "country", "window_start", "average_events")
    return rates.rate_update_anomalies(loaded)


def latest_country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final rate per country and window."""
    return rates.latest_country_rates(rate_log(spark, data_dir))


def country_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final rate per country per minute of window start."""
    return rates.country_rate_series(latest_country_rates(spark, data_dir))


def country_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the trailing mean over its own last seven series points."""
    return reports.country_rolling_mean(country_rate_series(spark, data_dir))


def country_rolling_mean_shared_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trailing seven-period mean on a time axis shared by all countries."""
    return reports.country_rolling_mean_shared_axis(country_rate_series(spark, data_dir))


def rate_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and window, the final rate on the processor's rate topic beside the rate its raw topic gives."""
    emitted = read_topic_dump(spark, table_path(data_dir, EMITTED_RATE_TOPIC))
    updates = rates.decode_rate_messages(emitted).where(F.col("loaded"))
    return rates.reconcile_rates(country_event_rates(spark, data_dir), updates)


# DuckDB reference for loading the rate topic: one row per loaded message (CTE ``rl``).
RATE_LOG_SQL = """
WITH msgs AS (
  SELECT src_partition, src_offset, any_value(value) AS value,
         any_value(timezone('UTC', record_ts)) AS record_ts
  FROM rate_messages GROUP BY 1, 2
),
j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM msgs
),
p AS (
  SELECT src_partition, src_offset, record_ts,
    coalesce(json_extract_string(obj, '$.country'), '') AS country,
    json_extract_string(obj, '$.window_start') AS ws_text,
    json_extract_string(obj, '$.window_end') AS we_text,
    CASE WHEN json_type(obj, '$.average_events') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(obj, '$.average_events') AS DOUBLE) END AS average_events
  FROM j WHERE obj IS NOT NULL
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ws_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ws_text, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(ws_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(ws_text, '%Y-%m-%d %H:%M:%S') END AS window_start,
    CASE WHEN regexp_full_match(we_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(we_text, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(we_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(we_text, '%Y-%m-%d %H:%M:%S') END AS window_end
  FROM p
),
rl AS (
  SELECT src_partition, src_offset, country, window_start, window_end, average_events
  FROM t WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND average_events IS NOT NULL
),
lr AS (
  SELECT country, window_start, max(window_end) AS window_end, max(average_events) AS average_events
  FROM rl GROUP BY 1, 2
),
se AS (
  SELECT date_trunc('minute', window_start) AS window_start, country, avg(average_events) AS avg_events
  FROM lr GROUP BY 1, 2
)
"""

LOAD_RATES_TABLE_SQL = RATE_LOG_SQL + "SELECT * FROM rl"

RATE_UPDATE_LAG_SQL = RATE_LOG_SQL + """
, g AS (
  SELECT m.country, m.window_start, max(m.window_end) AS window_end, count(*) AS updates,
         min(t.record_ts) AS first_update, max(t.record_ts) AS last_update, max(m.average_events) AS final_average_events
  FROM rl m JOIN t USING (src_partition, src_offset) GROUP BY 1, 2
)
SELECT country, window_start, window_end, updates, first_update, last_update,
       CAST(floor(epoch(last_update)) AS BIGINT) - CAST(epoch(window_end) AS BIGINT) AS seconds_after_close,
       final_average_events
FROM g
"""

LATEST_COUNTRY_RATES_SQL = RATE_LOG_SQL + "SELECT * FROM lr"

MERGE_RATE_UPDATES_SQL = LATEST_COUNTRY_RATES_SQL

COUNTRY_RATE_SERIES_SQL = RATE_LOG_SQL + "SELECT * FROM se"

COUNTRY_ROLLING_MEAN_SQL = RATE_LOG_SQL + """
SELECT window_start, country, avg_events,
       avg(avg_events) OVER (PARTITION BY country ORDER BY window_start ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS rolling_mean
FROM se
"""

COUNTRY_ROLLING_MEAN_SHARED_AXIS_SQL = RATE_LOG_SQL + """
, axis AS (SELECT window_start, row_number() OVER (ORDER BY window_start) AS pos
           FROM (SELECT DISTINCT window_start FROM se)),
  grid AS (SELECT a.window_start, a.pos, c.country, s.avg_events
           FROM axis a CROSS JOIN (SELECT DISTINCT country FROM se) c
           LEFT JOIN se s ON s.window_start = a.window_start AND s.country = c.country),
  rolled AS (SELECT window_start, country,
                    avg(avg_events) OVER (PARTITION BY country ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean,
                    count(avg_events) OVER (PARTITION BY country ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n
             FROM grid)
SELECT window_start, country, rolling_mean FROM rolled WHERE n >= 1
"""

RATE_UPDATE_ANOMALIES_SQL = RATE_LOG_SQL + """
, o AS (
  SELECT m.country, m.window_start, m.average_events,
         max(m.average_events) OVER (PARTITION BY m.country, m.window_start ORDER BY t.record_ts, m.src_partition, m.src_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM rl m JOIN t USING (src_partition, src_offset)
),
g AS (
  SELECT country, window_start, count(*) AS updates,
         count(*) FILTER (WHERE average_events = best_before) AS repeats,
         count(*) FILTER (WHERE average_events < best_before) AS regressions,
         max(average_events) AS final_average_events
  FROM o GROUP BY 1, 2
)
SELECT * FROM g WHERE repeats > 0 OR regressions > 0
"""

RATE_TOPIC_RECONCILIATION_SQL = f"""
WITH raw AS ({COUNTRY_EVENT_RATES_SQL}),
log AS ({RATE_LOG_SQL.replace("FROM rate_messages", "FROM emitted_rate_messages")} SELECT * FROM rl),
parts AS (SELECT country, window_start, src_partition, max(average_events) AS rate FROM log GROUP BY 1, 2, 3),
topic AS (SELECT country, window_start, sum(rate) AS topic_rate FROM parts GROUP BY 1, 2)
SELECT country, window_start, average_events AS raw_rate, topic_rate,
       coalesce(abs(average_events - topic_rate) < 0.1, false) AS matches
FROM raw FULL JOIN topic USING (country, window_start)
"""
