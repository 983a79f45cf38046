"""Repairs of stored tables, users' visits, and the rate topic's reconciliation."""

import datetime as dt

import pytest

from clickpulse.operators.users import user_retention, user_sessions
from clickpulse.plans import events, rates, repairs
from clickpulse.plans.messages import raw_messages
from clickpulse.session import new_run_dir, prepare_session
from tests.frames import assert_matches, duck

CASES = [
    (events.user_sessions, events.USER_SESSIONS_SQL),
    (events.user_retention, events.USER_RETENTION_SQL),
    (rates.rate_topic_reconciliation, rates.RATE_TOPIC_RECONCILIATION_SQL),
    (repairs.backfill_day, repairs.BACKFILL_DAY_SQL),
    (repairs.recover_rejected_events, repairs.RECOVER_REJECTED_EVENTS_SQL),
    (repairs.convert_legacy_dead_letters, repairs.CONVERT_LEGACY_DEAD_LETTERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, job, sql):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, sf_dir), sql, duck(sf_dir))


def _visits(spark, times):
    start = dt.datetime(2025, 3, 1, 23, 40)
    rows = [(7, start + dt.timedelta(minutes=m), page) for m, page in times]
    return spark.createDataFrame(rows, "user_id long, timestamp timestamp, page_url string")


def test_a_gap_of_exactly_the_limit_does_not_split(spark):
    prepare_session(spark)
    got = user_sessions(_visits(spark, [(0, "/a"), (30, "/b"), (60, "/a"), (60, "/a"), (90.5, "")])).orderBy("session_start")
    assert [(r.events, r.pages) for r in got.collect()] == [(4, 2), (1, 1)]


def test_users_without_known_time_are_in_no_cohort(spark):
    prepare_session(spark)
    rows = spark.createDataFrame([(1, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))], "user_id long, timestamp timestamp")
    assert user_retention(rows).count() == 0


def test_a_second_replay_adds_nothing(spark, data_root):
    prepare_session(spark)
    root = new_run_dir(spark, "recovery-test")
    repairs.ingest_recoverably(raw_messages(spark, f"{data_root}/odd"), root)
    repairs.replay_rejects(spark, root, repairs.REPLAY_COUNTRIES)
    first = sorted(map(str, repairs.read_recovered(spark, root).collect()))
    repairs.replay_rejects(spark, root, repairs.REPLAY_COUNTRIES)
    assert sorted(map(str, repairs.read_recovered(spark, root).collect())) == first


def test_listings_that_do_not_convert_are_counted(spark):
    import json

    prepare_session(spark)
    # Made up for the test: field listings with separators inside values, and broken ones.
    form = "Event(eventType={}, userId={}, pageUrl=/a, buttonId=null, deviceType=, country=GB, timestamp=x)y)"
    raws = [form.format("a, b", "-3"), form.format("null", "null"), form.format("a", "1.5"), form.format("a", "9" * 20), "Event(", "other"]
    rows = [(None, json.dumps({"raw_data": raw}), None, 0, i) for i, raw in enumerate(raws)]
    topic = spark.createDataFrame(rows, "record_key string, value string, record_ts timestamp, src_partition int, src_offset long")
    path = f"{new_run_dir(spark, 'listings-test')}/raw"
    assert repairs.write_listings_as_payloads(topic, path) == (2, 3)
    got = {r.src_offset: json.loads(r.value) for r in spark.read.parquet(path).collect()}
    assert got[0]["event_type"] == "a, b" and got[0]["user_id"] == -3 and got[0]["timestamp"] == "x)y"
    assert got[1]["event_type"] is None and got[1]["user_id"] is None and got[1]["device_type"] == ""
