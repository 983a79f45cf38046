"""Answers from stored day summaries against exact ones from the events."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import summaries as operators
from clickpulse.plans import summaries
from clickpulse.plans.events import stored_events
from clickpulse.plans.messages import timed_messages
from clickpulse.session import prepare_session
from tests.frames import assert_matches, duck

EPOCH = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_users_on_days_match_duckdb_sql(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(summaries.users_active_on_days(spark, sf_dir), summaries.USERS_ACTIVE_ON_DAYS_SQL, duck(sf_dir))


def test_ids_at_the_edges_of_bitmaps(spark):
    prepare_session(spark)
    days = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    ids = [1, 32_768, 32_769, 65_536, 2**62]
    rows = [(u, day) for k, u in enumerate(ids) for day in days[: k % 3 + 1]] * 2
    index = operators.daily_active_users(spark.createDataFrame(rows, "user_id long, timestamp timestamp"))
    got = {r.user_id: (r.days_active, r.on_all) for r in operators.users_on_days(index, [d.date() for d in days[:2]]).collect()}
    assert got == {u: (min(2, k % 3 + 1), k % 3 > 0) for k, u in enumerate(ids)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_estimates_within_five_percent(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    users = defaultdict(set)
    for row in stored_events(spark, sf_dir).select("user_id", "timestamp", "country").distinct().collect():
        users[row.country, row.timestamp == EPOCH, row.timestamp.date()].add(row.user_id)
    known = {(country, day): ids for (country, untimed, day), ids in users.items() if not untimed}
    got = {(r.country, r.event_date): r for r in summaries.active_users_over_spans(spark, sf_dir).collect()}
    assert got.keys() == known.keys()
    for (country, day), row in got.items():
        for span, estimate in ((7, row.users_7_days), (28, row.users_28_days)):
            exact = len(set().union(*(known.get((country, day - dt.timedelta(days=k)), ()) for k in range(span))))
            assert abs(estimate - exact) <= 0.05 * exact
    whole = defaultdict(set)
    for (country, _, _), ids in users.items():
        whole[country] |= ids
    pairs = summaries.shared_users_by_country(spark, sf_dir).collect()
    assert {(r.country_a, r.country_b) for r in pairs} == {(a, b) for a in whole for b in whole if a < b}
    for row in pairs:
        a, b = whole[row.country_a], whole[row.country_b]
        assert abs(row.either_users - len(a | b)) <= 0.05 * len(a | b)
        assert abs(row.shared_users - len(a & b)) <= 0.05 * len(a | b)


def test_large_user_sketches_stay_close(spark):
    prepare_session(spark)
    day = F.timestamp_seconds(F.lit(1_740_787_200) + F.col("id") % 5 * 86_400)
    events = spark.range(400_000).select((F.col("id") % 150_000).alias("user_id"), day.alias("timestamp"), F.lit("US").alias("country"))
    for row in operators.users_over_spans(operators.daily_user_sketches(events), (5,)).collect():
        days = (row.event_date - dt.date(2025, 3, 1)).days + 1
        assert abs(row.users_5_days - 30_000 * days) <= 0.03 * 30_000 * days


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantiles_within_their_rank_error(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    timed = timed_messages(spark, sf_dir).where("is_valid and timestamp is not null and not ts_broken")
    delays = defaultdict(dict)
    for r in timed.select("src_partition", "src_offset", "record_ts", "event_ts").collect():
        delays[r.record_ts.date()][r.src_partition, r.src_offset] = int((r.record_ts.replace(microsecond=0) - r.event_ts).total_seconds())
    got = {(r.record_date, r.span): r for r in summaries.delay_quantiles(spark, sf_dir).collect()}
    assert len(got) == 2 * len(delays)
    so_far: list[int] = []
    for day in sorted(delays):
        so_far = sorted([*so_far, *delays[day].values()])
        for row, known in ((got[day, "day"], sorted(delays[day].values())), (got[day, "to_date"], so_far)):
            assert row.events == len(known)
            for value, share in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99), (row.p999, 0.999)):
                assert bisect_left(known, value) <= (share + 0.002) * len(known)
                assert bisect_right(known, value) >= (share - 0.002) * len(known)
