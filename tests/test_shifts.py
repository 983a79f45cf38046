"""Unusual windows and shifted reject shares: against SQL, and with planted cases."""

import datetime as dt
import random

import pytest

from clickpulse.operators import shifts
from clickpulse.plans import raw
from clickpulse.session import prepare_session
from tests.frames import assert_matches, duck

CASES = [(raw.unusual_country_rates, raw.UNUSUAL_COUNTRY_RATES_SQL), (raw.reject_share_shifts, raw.REJECT_SHARE_SHIFTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, job, sql):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, sf_dir), sql, duck(sf_dir))


def test_planted_spikes_are_unusual_and_weekly_peaks_are_not(spark):
    prepare_session(spark)
    draw, start, rows = random.Random(1), dt.datetime(2025, 3, 3), []
    planted = {start + dt.timedelta(days=9, hours=4, minutes=5): 90, start + dt.timedelta(days=12, hours=20): 0}
    for k in range(28 * 288):
        at = start + dt.timedelta(minutes=5 * k)
        usual = 400 if at.weekday() == 4 and at.hour == 20 else 30
        events = planted.get(at, usual + draw.randint(-5, 5))
        if events:
            rows.append(("US", at, events))
    judged = shifts.unusual_rates(spark.createDataFrame(rows, "country string, window_start timestamp, events long"))
    assert judged.count() == 28 * 288
    assert {r.window_start for r in judged.where("unusual").collect()} == set(planted)


def test_planted_shift_is_found_within_a_day(spark):
    prepare_session(spark)
    draw, rows = random.Random(2), []
    for part, (before, after) in enumerate([(0.1, 0.14), (0.1, 0.1), (0.0, 0.0)]):
        for day in range(28):
            share = before if day < 17 else after
            rows.append((part, dt.date(2025, 3, 1) + dt.timedelta(days=day), 2_000, sum(draw.random() < share for _ in range(2_000))))
    days = spark.createDataFrame([*rows, (9, dt.date(2025, 3, 1), 5, 1)], "src_partition int, day date, messages long, rejects long")
    got = {r.src_partition: r for r in shifts.share_shifts(days).collect()}
    assert got.keys() == {0, 1, 2}
    assert got[0].shifted and abs((got[0].change_date - dt.date(2025, 3, 18)).days) <= 1
    assert not got[1].shifted and (got[2].strength, got[2].shifted, got[2].change_date) == (0.0, False, dt.date(2025, 3, 2))
