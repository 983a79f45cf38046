"""Jobs over the stored events table: counts, DAU and chart inputs."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import flows, metrics, reports, users
from clickpulse.session import new_run_dir, prepare_session
from clickpulse.sources.tables import read_dau_blocks, read_events_table, table_path

EVENTS_TABLE = "web_events"
DAU_TABLE = "dau_blocks"


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_events_table(spark, table_path(data_dir, EVENTS_TABLE))


def event_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per country."""
    return metrics.event_counts_by_country(stored_events(spark, data_dir))


EVENT_COUNTS_BY_COUNTRY_SQL = "SELECT country, count(*) AS event_count FROM web_events GROUP BY country"


def event_counts_by_country_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per country per minute of payload time."""
    return metrics.event_counts_by_country_minute(stored_events(spark, data_dir))


EVENT_COUNTS_BY_COUNTRY_MINUTE_SQL = """
SELECT date_trunc('minute', timezone('UTC', "timestamp")) AS window_start, country, count(*) AS event_count
FROM web_events GROUP BY 1, 2
"""


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per exact page_url; every event type counts."""
    return metrics.page_visit_counts(stored_events(spark, data_dir))


PAGE_VISIT_COUNTS_SQL = "SELECT page_url, count(*) AS event_count FROM web_events GROUP BY page_url"


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type and each type's share of all events."""
    return reports.event_type_distribution(stored_events(spark, data_dir))


EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event_type, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS share
FROM web_events GROUP BY event_type
"""


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most visited pages, ties broken by the smaller page URL."""
    return reports.top_pages(metrics.page_visit_counts(stored_events(spark, data_dir)), k=5)


TOP_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visit_count DESC, page_url) AS INTEGER) AS rank, page_url, visit_count
FROM (SELECT page_url, count(*) AS visit_count FROM web_events GROUP BY page_url)
ORDER BY visit_count DESC, page_url LIMIT 5
"""


def dau_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily active users per UTC day and country."""
    return metrics.dau_by_country(stored_events(spark, data_dir))


DAU_BY_COUNTRY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, country, count(DISTINCT user_id) AS dau
FROM web_events GROUP BY 1, 2
"""


def dau_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily active users per UTC day over all countries."""
    return metrics.dau_global(stored_events(spark, data_dir))


DAU_GLOBAL_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(DISTINCT user_id) AS dau
FROM web_events GROUP BY 1
"""


def approx_dau_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active users per day and country from a fixed-size sketch."""
    return metrics.approx_dau_by_country(stored_events(spark, data_dir))


def approx_dau_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active users per day from a fixed-size sketch."""
    return metrics.approx_dau_global(stored_events(spark, data_dir))


def device_type_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: events, events carrying a device type, and their share."""
    return metrics.device_type_adoption(stored_events(spark, data_dir))


DEVICE_TYPE_ADOPTION_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, count(*) AS events,
       count(device_type) AS with_device_type, count(device_type) / count(*) AS share
FROM web_events GROUP BY 1
"""


def country_event_rates_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per minute per country in five-minute windows of payload time."""
    return metrics.country_event_rates(stored_events(spark, data_dir), time_col="timestamp")


COUNTRY_EVENT_RATES_BY_EVENT_TIME_SQL = """
SELECT country, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timezone('UTC', "timestamp")) + INTERVAL 5 MINUTE AS window_end,
       count(*) / 5.0 AS average_events
FROM web_events GROUP BY 1, 2, 3
"""


def dau_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DAU line chart: the sum of stored partial DAU rows per day and country."""
    prepare_session(spark)
    return metrics.dau_over_time(read_dau_blocks(spark, table_path(data_dir, DAU_TABLE)))


DAU_OVER_TIME_SQL = """
SELECT event_date, country, sum(dau)::BIGINT AS dau FROM dau_blocks GROUP BY 1, 2
"""


def page_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose visits are split across spellings (case, spaces, query strings, trailing slash)."""
    return metrics.page_variants(stored_events(spark, data_dir))


PAGE_VARIANT_REPORT_SQL = """
WITH n AS (
  SELECT page_url, lower(trim(regexp_replace(page_url, '\\?.*$', ''))) AS bare FROM web_events
),
p AS (
  SELECT CASE WHEN regexp_full_match(bare, '/+') THEN '/' ELSE regexp_replace(bare, '/+$', '') END AS page, page_url
  FROM n
),
s AS (SELECT page, page_url, count(*) AS n FROM p GROUP BY 1, 2)
SELECT page, count(*) AS variants, sum(n)::BIGINT AS visits, max(n) AS top_variant_visits
FROM s GROUP BY page HAVING count(*) >= 2
"""

# Share of a day's events above which a user is reported as heavy.
HEAVY_USER_SHARE = 0.01


def heavy_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who sent at least 1% of a day's stored events and three times its mean, such as automated clients."""
    return metrics.heavy_users(stored_events(spark, data_dir), HEAVY_USER_SHARE)


HEAVY_USER_REPORT_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, user_id FROM web_events),
u AS (SELECT event_date, user_id, count(*) AS events FROM e GROUP BY 1, 2),
d AS (SELECT event_date, sum(events) AS day_events, avg(events) AS mean FROM u GROUP BY 1)
SELECT u.event_date, user_id, events, events / day_events AS share
FROM u JOIN d USING (event_date) WHERE events / day_events >= 0.01 AND events >= 3 * mean
"""


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most visited pages of each UTC day of payload time."""
    return reports.daily_top_pages(stored_events(spark, data_dir), k=5)


DAILY_TOP_PAGES_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, page_url, count(*) AS visit_count
  FROM web_events GROUP BY 1, 2
),
r AS (
  SELECT event_date, CAST(row_number() OVER (PARTITION BY event_date ORDER BY visit_count DESC, page_url) AS INTEGER) AS rank,
         page_url, visit_count
  FROM c
)
SELECT * FROM r WHERE rank <= 5
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits: stored events split where the user was inactive for more than 30 minutes."""
    return users.user_sessions(stored_events(spark, data_dir))


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, page_url, timezone('UTC', "timestamp") AS ts FROM web_events
  WHERE timezone('UTC', "timestamp") <> TIMESTAMP '1970-01-01 00:00:00'
),
g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM e
),
s AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM g
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(DISTINCT page_url) AS pages
FROM s GROUP BY user_id, visit
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return users.user_retention(stored_events(spark, data_dir))


USER_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM web_events
  WHERE timezone('UTC', "timestamp") <> TIMESTAMP '1970-01-01 00:00:00'
),
c AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY 1),
n AS (SELECT cohort_date, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users
FROM a JOIN c USING (user_id) JOIN n USING (cohort_date) GROUP BY 1, 2
"""


def page_click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers of each page click on it and then go on to another page within a day."""
    return flows.page_click_funnel(stored_events(spark, data_dir))


PAGE_CLICK_FUNNEL_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, page_url, event_type, timezone('UTC', "timestamp") AS ts FROM web_events
  WHERE timezone('UTC', "timestamp") <> TIMESTAMP '1970-01-01 00:00:00'
),
v AS (SELECT * FROM e WHERE event_type = 'page_view'),
c AS (
  SELECT DISTINCT v.user_id, v.page_url, v.ts AS seen, e.ts AS clicked FROM v JOIN e USING (user_id, page_url)
  WHERE e.event_type = 'button_click' AND e.ts > v.ts AND e.ts <= v.ts + INTERVAL 24 HOUR
),
w AS (
  SELECT DISTINCT c.user_id, c.page_url FROM c JOIN v ON v.user_id = c.user_id AND v.page_url <> c.page_url
  WHERE v.ts > clicked AND v.ts <= seen + INTERVAL 24 HOUR
)
SELECT page_url, viewers, coalesce(clickers, 0) AS clickers, coalesce(continued, 0) AS continued
FROM (SELECT page_url, count(DISTINCT user_id) AS viewers FROM v GROUP BY 1)
LEFT JOIN (SELECT page_url, count(DISTINCT user_id) AS clickers FROM c GROUP BY 1) USING (page_url)
LEFT JOIN (SELECT page_url, count(*) AS continued FROM w GROUP BY 1) USING (page_url)
"""


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages ranked by where visitors end up when they move from page to page."""
    events, root = users.with_known_time(stored_events(spark, data_dir)), new_run_dir(spark, "page-flow")
    tables = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{root}/{next(tables)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return flows.flow_rank(events.select("page_url").distinct(), flows.page_moves(events), store)
