"""The decoder against a brute-force classification of generated payloads."""

import datetime as dt
import decimal
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.operators.decode import decode_events
from clickpulse.operators.quality import validate_events
from clickpulse.schemas import ENVELOPE

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
COUNTRIES = ["US", "CA", "UK", "DE", "FR", "JP", "us", "GB", "XX", " US", ""]


def _reject(_):
    raise ValueError("not standard JSON")


def expected_code(text):
    """Brute force: the reject code of a payload, from Python's strict JSON parser."""
    if text is None or not text.strip():
        return "malformed_json"
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    uid = obj.get("user_id")
    if uid is not None:
        if isinstance(uid, bool) or not isinstance(uid, (int, float, str)):
            return "malformed_json"
        raw = uid if isinstance(uid, str) else json.dumps(uid)
        try:
            value = int(decimal.Decimal(raw.strip()))
        except (decimal.InvalidOperation, ValueError):
            return "malformed_json"
        if not LONG_MIN <= value <= LONG_MAX:
            return "malformed_json"
        uid = value
    if uid is None:
        return "missing_user_id"
    if uid < 0:
        return "negative_user_id"
    if uid == 0:
        return "zero_user_id"
    if obj.get("country") not in ("US", "CA", "UK", "DE", "FR", "JP"):
        return "invalid_country"
    return None


user_ids = st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
    st.sampled_from(["abc", "", "1.5", " 7", "12x", True, False]),
    st.lists(st.integers(), max_size=2),
)
payloads = st.fixed_dictionaries(
    {"country": st.sampled_from(COUNTRIES)},
    optional={"user_id": user_ids, "event_type": st.text(max_size=5), "extra": st.dictionaries(st.text(max_size=3), st.integers(), max_size=2)},
).map(json.dumps)
texts = st.one_of(
    payloads,
    payloads.flatmap(lambda s: st.integers(min_value=0, max_value=len(s)).map(lambda n: s[:n])),
    st.sampled_from(["null", "42", "[]", '"x"', "{'user_id': 1}", '{"user_id": NaN}', "", "  "]),
    st.none(),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=20, max_size=60))
def test_codes_match_brute_force(spark, batch):
    rows = [(None, text, dt.datetime(2024, 1, 1), 0, i) for i, text in enumerate(batch)]
    out = validate_events(decode_events(spark.createDataFrame(rows, ENVELOPE)))
    got = {r.src_offset: r.error_code for r in out.select("src_offset", "error_code").collect()}
    for i, text in enumerate(batch):
        assert got[i] == expected_code(text), text


def expected_time(text):
    """Brute force: the UTC time a payload time stands for, 'missing', or None when broken."""
    if text is None:
        return dt.datetime(1970, 1, 1)
    if text.isascii() and text.isdigit() and 9 <= len(text) <= 10:
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(text))
    for pattern, sep in (("%Y-%m-%dT%H:%M:%S", "T"), ("%Y-%m-%d %H:%M:%S", " ")):
        if len(text) == 19 and text[10] == sep and text.isascii():
            digits = text[:4] + text[5:7] + text[8:10] + text[11:13] + text[14:16] + text[17:19]
            if digits.isdigit() and text[4] == "-" and text[7] == "-" and text[13] == ":" and text[16] == ":":
                try:
                    return dt.datetime.strptime(text, pattern)
                except ValueError:
                    return None
    return None


time_texts = st.one_of(
    st.none(),
    st.integers(min_value=0, max_value=10**13).map(str),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%dT%H:%M:%S")
    ),
    st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.sampled_from(["2025-02-30T10:00:00", "2025-13-01 00:00:00", "2025-03-03T24:00:00", "2025", "yesterday",
                     "2025-03-03T10:00:00.000Z", "2025-03-03T10:00:00Z", " 1741000000", "1741000000.5", ""]),
    st.text(max_size=12),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(time_texts, min_size=20, max_size=60))
def test_payload_times_match_brute_force(spark, batch):
    from pyspark.sql import functions as F

    from clickpulse.functions.timestamps import parse_payload_time

    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    got = {r.i: r.ts for r in df.select("i", parse_payload_time(F.col("t")).alias("ts")).collect()}
    for i, text in enumerate(batch):
        assert got[i] == expected_time(text), text
