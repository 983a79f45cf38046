"""Jobs over the stored events, rate, dead-letter and DAU tables against DuckDB references."""

import pytest

from clickpulse.plans import dead_letters, events, rates
from tests.frames import assert_matches, duck

CASES = [
    (events.event_counts_by_country, events.EVENT_COUNTS_BY_COUNTRY_SQL),
    (events.event_counts_by_country_minute, events.EVENT_COUNTS_BY_COUNTRY_MINUTE_SQL),
    (events.page_visit_counts, events.PAGE_VISIT_COUNTS_SQL),
    (events.event_type_distribution, events.EVENT_TYPE_DISTRIBUTION_SQL),
    (events.top_pages, events.TOP_PAGES_SQL),
    (events.daily_top_pages, events.DAILY_TOP_PAGES_SQL),
    (events.dau_by_country, events.DAU_BY_COUNTRY_SQL),
    (events.dau_global, events.DAU_GLOBAL_SQL),
    (events.device_type_adoption, events.DEVICE_TYPE_ADOPTION_SQL),
    (events.country_event_rates_by_event_time, events.COUNTRY_EVENT_RATES_BY_EVENT_TIME_SQL),
    (events.dau_over_time, events.DAU_OVER_TIME_SQL),
    (events.page_variant_report, events.PAGE_VARIANT_REPORT_SQL),
    (events.heavy_user_report, events.HEAVY_USER_REPORT_SQL),
    (rates.rate_update_lag, rates.RATE_UPDATE_LAG_SQL),
    (rates.rate_update_anomalies, rates.RATE_UPDATE_ANOMALIES_SQL),
    (rates.latest_country_rates, rates.LATEST_COUNTRY_RATES_SQL),
    (rates.country_rate_series, rates.COUNTRY_RATE_SERIES_SQL),
    (rates.country_rolling_mean, rates.COUNTRY_ROLLING_MEAN_SQL),
    (rates.country_rolling_mean_shared_axis, rates.COUNTRY_ROLLING_MEAN_SHARED_AXIS_SQL),
    (dead_letters.dead_letters_by_minute, dead_letters.DEAD_LETTERS_BY_MINUTE_SQL),
    (dead_letters.dead_letter_page, dead_letters.DEAD_LETTER_PAGE_SQL),
    (dead_letters.dead_letter_reason_trend, dead_letters.DEAD_LETTER_REASON_TREND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, job, sql):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, sf_dir), sql, duck(sf_dir))


def test_top_pages_at_larger_scale(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    assert_matches(events.top_pages(spark, sf_dir), events.TOP_PAGES_SQL, duck(sf_dir))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_dau_within_ten_percent(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    exact = {(r.event_date, r.country): r.dau for r in events.dau_by_country(spark, sf_dir).collect()}
    approx = {(r.event_date, r.country): r.dau_estimate for r in events.approx_dau_by_country(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n, (key, n, approx[key])
    exact_g = {r.event_date: r.dau for r in events.dau_global(spark, sf_dir).collect()}
    approx_g = {r.event_date: r.dau_estimate for r in events.approx_dau_global(spark, sf_dir).collect()}
    assert exact_g.keys() == approx_g.keys()
    for key, n in exact_g.items():
        assert abs(approx_g[key] - n) <= 0.1 * n, (key, n, approx_g[key])


def test_page_normalization(spark):
    from pyspark.sql import functions as F

    from clickpulse.operators.metrics import normalized_page

    urls = ["/Page/1", "/page/1/", " /page/1", "/page/1?utm=x", "/", "//", "", "/search?q=a b"]
    df = spark.createDataFrame([(u,) for u in urls], "page_url string")
    got = [r.p for r in df.select(normalized_page(F.col("page_url")).alias("p")).collect()]
    assert got == ["/page/1", "/page/1", "/page/1", "/page/1", "/", "/", "", "/search"]


def test_sql_datasets_are_created_once(spark, data_root):
    from clickpulse.plans.tables import register_datasets

    sf_dir = f"{data_root}/sf0.001"
    con = duck(sf_dir)
    first = {r.dataset: r.row_count for r in register_datasets(spark, sf_dir).collect()}
    second = {r.dataset: r.row_count for r in register_datasets(spark, sf_dir).collect()}
    assert first == second
    assert first["events"] == con.sql("SELECT count(*) FROM web_events").fetchall()[0][0]
    assert first["daily_active_users_final"] == con.sql("SELECT count(*) FROM dau_blocks").fetchall()[0][0]
    assert first["country_event_averages_raw"] == len(con.sql(rates.LOAD_RATES_TABLE_SQL).fetchall())
    assert first["dlq_table"] == len(con.sql(dead_letters.LOAD_DEAD_LETTER_TABLE_SQL).fetchall())
    assert spark.sql("SELECT count(*) FROM events WHERE country = 'US'").collect()[0][0] > 0


def test_each_data_folder_has_its_own_datasets(spark, data_root):
    from clickpulse.plans.tables import register_datasets

    for scale in ("sf0.001", "odd", "sf0.001"):
        got = {r.dataset: r.row_count for r in register_datasets(spark, f"{data_root}/{scale}").collect()}
        assert got["events"] == duck(f"{data_root}/{scale}").sql("SELECT count(*) FROM web_events").fetchall()[0][0]


def test_daily_top_pages_with_few_buckets(spark, data_root):
    from clickpulse.operators.reports import daily_top_pages

    sf_dir = f"{data_root}/sf0.01"
    ev = events.stored_events(spark, sf_dir)
    # Two buckets force many candidates per bucket; the per-day result must not change.
    assert_matches(daily_top_pages(ev, k=5, buckets=2), events.DAILY_TOP_PAGES_SQL, duck(sf_dir))
