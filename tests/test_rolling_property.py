"""Rolling means against a brute-force Python computation on random series with gaps."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.operators.reports import country_rolling_mean, country_rolling_mean_shared_axis

T0 = dt.datetime(2025, 3, 3)

points = st.lists(
    st.tuples(st.sampled_from(["US", "DE", "JP"]), st.integers(min_value=0, max_value=3000), st.integers(0, 50)),
    min_size=1,
    max_size=80,
    unique_by=lambda p: (p[0], p[1]),
)


def brute_own(rows, periods=7):
    out = {}
    for country in {c for c, _, _ in rows}:
        series = sorted((m, v) for c, m, v in rows if c == country)
        for i, (m, _) in enumerate(series):
            frame = [v for _, v in series[max(0, i - periods + 1) : i + 1]]
            out[(m, country)] = sum(frame) / len(frame)
    return out


def brute_shared(rows, periods=7):
    axis = sorted({m for _, m, _ in rows})
    values = {(c, m): v for c, m, v in rows}
    out = {}
    for country in {c for c, _, _ in rows}:
        for i, m in enumerate(axis):
            frame = [values[(country, a)] for a in axis[max(0, i - periods + 1) : i + 1] if (country, a) in values]
            if frame:
                out[(m, country)] = sum(frame) / len(frame)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points)
def test_rolling_means_match_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(T0 + dt.timedelta(minutes=m), c, float(v)) for c, m, v in rows],
        "window_start timestamp, country string, avg_events double",
    )
    minute = {T0 + dt.timedelta(minutes=m): m for _, m, _ in rows}
    own = {(minute[r.window_start], r.country): r.rolling_mean for r in country_rolling_mean(df).collect()}
    shared = {(minute[r.window_start], r.country): r.rolling_mean for r in country_rolling_mean_shared_axis(df).collect()}
    want_own, want_shared = brute_own(rows), brute_shared(rows)
    assert own.keys() == want_own.keys() and shared.keys() == want_shared.keys()
    for key, value in want_own.items():
        assert abs(own[key] - value) < 1e-9, key
    for key, value in want_shared.items():
        assert abs(shared[key] - value) < 1e-9, key
