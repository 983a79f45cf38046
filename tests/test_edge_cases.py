"""Edge cases of decoding, validation, times, windows and charts on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.decode import decode_events, normalize_timestamps, rekey_by_country
from clickpulse.operators.metrics import country_window_counts, dau_by_country, dau_over_time, dau_per_block
from clickpulse.operators.quality import dead_letter_records, validate_events
from clickpulse.operators.reports import country_rolling_mean, country_rolling_mean_shared_axis, top_pages
from clickpulse.schemas import ENVELOPE
from clickpulse.sources.topics import distinct_messages

T0 = dt.datetime(2024, 1, 1)


def envelopes(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [(k, v, T0, 0, i) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, ENVELOPE)


# Payload variants and the reject code each should get (None = valid).
PAYLOADS = [
    ('{"user_id":1,"country":"US"}', None),
    ('{"user_id":1,"country":"US","extra":[1]}', None),
    ('{"user_id":"123","country":"US"}', None),
    ('{"user_id":1.9,"country":"US"}', None),
    ('{"user_id":9223372036854775807,"country":"UK"}', None),
    ('{"user_id":0,"country":"US"}', "zero_user_id"),
    ('{"user_id":-1,"country":"ZZ"}', "negative_user_id"),
    ('{"user_id":1,"country":"us"}', "invalid_country"),
    ('{"user_id":1,"country":"GB"}', "invalid_country"),
    ('{"user_id":1,"country":" US"}', "invalid_country"),
    ('{"user_id":1}', "invalid_country"),
    ('{"country":"US"}', "missing_user_id"),
    ('{"user_id":null,"country":"US"}', "missing_user_id"),
    ("{}", "missing_user_id"),
    ('{"user_id":"abc","country":"US"}', "malformed_json"),
    ('{"user_id":true,"country":"US"}', "malformed_json"),
    ('{"user_id":99999999999999999999,"country":"US"}', "malformed_json"),
    ('{"user_id":9223372036854775808,"country":"US"}', "malformed_json"),
    ('{"user_id":1,', "malformed_json"),
    ('{"user_id":1,"country":"US"}{"user_id":2,"country":"US"}', "malformed_json"),
    ('{"user_id":1,"country":"US"},{"user_id":2,"country":"US"}', "malformed_json"),
    ('{"user_id":1,"country":"US"} junk }', "malformed_json"),
    ('{"user_id":0.9999999999999999999,"country":"US"}', "zero_user_id"),
    ('{"user_id":1.5e1,"country":"US"}', None),
    # An object followed by one that poses as the parser's end mark.
    ('{"user_id":1,"country":"US"},{"__end":"1"}]', "malformed_json"),
    ("{'user_id':1,'country':'US'}", "malformed_json"),
    ('[{"user_id":1,"country":"US"}]', "malformed_json"),
    ("null", "malformed_json"),
    ("42", "malformed_json"),
    ('"text"', "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ('{"user_id":1,"country":"US"} trailing', "malformed_json"),
    ('\x01{"event_type": "page <not json>', "malformed_json"),
]


def test_reject_codes(spark):
    df = validate_events(decode_events(envelopes(spark, [p for p, _ in PAYLOADS])))
    got = {r.src_offset: r.error_code for r in df.select("src_offset", "error_code").collect()}
    for i, (payload, code) in enumerate(PAYLOADS):
        assert got[i] == code, payload


def test_user_id_typing(spark):
    values = ['{"user_id":"123"}', '{"user_id":1.9}', '{"user_id":-2.7}', '{"user_id":9223372036854775807}']
    got = [r.user_id for r in decode_events(envelopes(spark, values)).orderBy("src_offset").collect()]
    assert got == [123, 1, -2, 9223372036854775807]


def test_reject_messages_and_payload_kept(spark):
    values = ['{"user_id":0,"country":"US"}', '{"user_id":-5,"country":"XX"}', "not json", None]
    df = validate_events(decode_events(envelopes(spark, values))).where(~F.col("is_valid"))
    rows = dead_letter_records(df, clock=F.lit(T0).cast("timestamp")).orderBy("src_offset").collect()
    assert [r.error_message for r in rows] == [
        "Invalid event: invalid country",
        "Invalid event: negative user_id",
        "Invalid event: malformed json",
        "Invalid event: malformed json",
    ]
    assert [r.raw_data for r in rows] == [values[0], values[1], "not json", ""]


def test_field_listing(spark):
    payload = (
        '{"event_type": "page_view", "user_id": -1, "page_url": "/test", "button_id": "btn-1", '
        '"timestamp": "2024-01-01T00:00:00", "country": "ZZ", "device_type": "mobile"}'
    )
    df = validate_events(decode_events(envelopes(spark, [payload])))
    row = dead_letter_records(df, raw_format="fields").collect()[0]
    assert row.raw_data == (
        "Event(eventType=page_view, userId=-1, pageUrl=/test, buttonId=btn-1, deviceType=mobile, "
        "country=ZZ, timestamp=2024-01-01T00:00:00)"
    )
    assert row.error_message == "Invalid event: negative user_id"


def test_routing_keys(spark):
    values = ['{"user_id":1,"country":"US"}', '{"user_id":1,"country":"US"}', "bad", '{"user_id":1}']
    df = rekey_by_country(decode_events(envelopes(spark, values, keys=[None, "US", None, None])))
    rows = df.orderBy("src_offset").select("key", "legacy_key").collect()
    assert [tuple(r) for r in rows] == [("US", "US"), ("US", "UNKNOWN"), ("UNKNOWN", "UNKNOWN"), ("UNKNOWN", None)]


@pytest.mark.parametrize(
    "ts,expected",
    [
        ("1704067200", dt.datetime(2024, 1, 1)),
        ('"1704067200"', dt.datetime(2024, 1, 1)),
        ('"2024-01-01T00:00:00"', dt.datetime(2024, 1, 1)),
        ('"2024-01-01 00:00:00"', dt.datetime(2024, 1, 1)),
        ("null", dt.datetime(1970, 1, 1)),
        (None, dt.datetime(1970, 1, 1)),
        ('"yesterday"', "broken"),
        ('"2024"', "broken"),
        ("1704067200000", "broken"),
        ('"2024-01-01T00:00:00.000Z"', "broken"),
        ('"2024-13-45T00:00:00"', "broken"),
        ('"01/01/2024 00:00"', "broken"),
    ],
)
def test_payload_times(spark, ts, expected):
    payload = '{"user_id":1}' if ts is None else '{"user_id":1,"timestamp":' + ts + "}"
    row = normalize_timestamps(decode_events(envelopes(spark, [payload]))).collect()[0]
    if expected == "broken":
        assert row.ts_broken and row.event_ts is None
    else:
        assert not row.ts_broken and row.event_ts == expected


def test_time_with_line_end_is_broken(spark):
    for text in ("1741000000\\n", "2025-03-03T10:00:00\\n", "2025-03-03 10:00:00\\n"):
        payload = '{"user_id":1,"timestamp":"' + text + '"}'
        assert normalize_timestamps(decode_events(envelopes(spark, [payload]))).collect()[0].ts_broken


def test_topic_messages_must_be_one_object(spark):
    from clickpulse.operators.dead_letters import decode_dead_letter_messages
    from clickpulse.operators.rates import decode_rate_messages

    rate = '{"country":"US","window_start":"2025-03-03T10:00:00","window_end":"2025-03-03T10:05:00","average_events":1.0}'
    dead = '{"error_message":"x","raw_data":"{}","timestamp":"2025-03-03T10:00:00"}'
    for decode, message in ((decode_rate_messages, rate), (decode_dead_letter_messages, dead)):
        values = [message, message + message, f"{message},{message}", message + " junk }", None]
        rows = decode(envelopes(spark, values)).orderBy("src_offset").collect()
        assert [r.loaded for r in rows] == [True, False, False, False, False]


def test_window_edges(spark):
    times = [T0, T0 + dt.timedelta(minutes=4, seconds=59, microseconds=999000), T0 + dt.timedelta(minutes=5)]
    df = spark.createDataFrame([(t, "US") for t in times], "record_ts timestamp, country string")
    rows = country_window_counts(df).orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.event_count) for r in rows] == [
        (T0, T0 + dt.timedelta(minutes=5), 2),
        (T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=10), 1),
    ]


def test_copies_count_once(spark):
    rows = [(None, '{"user_id":1,"country":"US"}', T0, 0, 7)] * 3 + [(None, '{"user_id":1,"country":"US"}', T0, 0, 8)]
    df = validate_events(decode_events(spark.createDataFrame(rows, ENVELOPE))).where("is_valid")
    counts = country_window_counts(distinct_messages(df, "record_ts", "country")).collect()
    assert [r.event_count for r in counts] == [2]


def _series(spark, rows):
    return spark.createDataFrame(rows, "window_start timestamp, country string, avg_events double")


def test_rolling_mean_over_own_points(spark):
    rows = [(T0 + dt.timedelta(minutes=i), "US", float(i + 1)) for i in range(8)]
    out = country_rolling_mean(_series(spark, rows)).orderBy("window_start").collect()
    assert [r.rolling_mean for r in out] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_rolling_mean_gaps_on_shared_axis(spark):
    rows = [(T0 + dt.timedelta(minutes=i), "US", float(i + 1)) for i in range(8)]
    rows += [(T0, "CA", 10.0), (T0 + dt.timedelta(minutes=7), "CA", 20.0)]
    own = {r.window_start: r.rolling_mean for r in country_rolling_mean(_series(spark, rows)).where("country = 'CA'").collect()}
    shared = {
        r.window_start: r.rolling_mean
        for r in country_rolling_mean_shared_axis(_series(spark, rows)).where("country = 'CA'").collect()
    }
    last = T0 + dt.timedelta(minutes=7)
    assert own[last] == 15.0
    assert shared[last] == 20.0
    # On the shared axis the first CA point stays in frame for six more axis times, then drops out.
    assert sorted(shared) == [T0 + dt.timedelta(minutes=i) for i in range(8)]


def test_top_pages_tie_break(spark):
    df = spark.createDataFrame(
        [("/b", 3), ("/a", 3), ("/c", 5), ("", 1), ("/B", 3)], "page_url string, event_count long"
    )
    out = [(r.rank, r.page_url, r.visit_count) for r in top_pages(df, k=3).collect()]
    assert out == [(1, "/c", 5), (2, "/B", 3), (3, "/a", 3)]


def test_dau_counts_user_once_but_blocks_overcount(spark):
    t = dt.datetime(2025, 3, 5, 10)
    rows = [(0, 10, t, "US", 1), (0, 1500, t, "US", 1), (0, 20, t, "US", 2)]
    events = spark.createDataFrame(rows, "src_partition int, src_offset long, event_ts timestamp, country string, user_id long")
    exact = dau_by_country(events, time_col="event_ts").collect()
    assert [(r.country, r.dau) for r in exact] == [("US", 2)]
    blocks = dau_per_block(events)
    summed = dau_over_time(blocks.select("event_date", "country", "dau")).collect()
    assert [r.dau for r in summed] == [3]


def test_axis_positions_match_a_global_numbering(spark):
    from clickpulse.operators.reports import axis_positions

    times = sorted({T0 + dt.timedelta(hours=7 * i, minutes=i % 5) for i in range(60)})
    df = spark.createDataFrame([(t,) for t in times], "window_start timestamp")
    got = sorted((r.window_start, r.pos) for r in axis_positions(df, "window_start").collect())
    assert got == [(t, i + 1) for i, t in enumerate(times)]


def test_old_and_new_event_files_read_together(spark, tmp_path):
    from clickpulse.sources.tables import read_events_table

    folder = str(tmp_path / "events")
    old = spark.createDataFrame(
        [("page_view", 1, "/a", "b1", T0, "US")],
        "event_type string, user_id long, page_url string, button_id string, timestamp timestamp, country string",
    )
    new = spark.createDataFrame(
        [("page_view", 2, "/b", "b2", T0, "DE", "mobile", "s-1")],
        "event_type string, user_id long, page_url string, button_id string, timestamp timestamp, country string, "
        "device_type string, session_id string",
    )
    old.write.parquet(folder)
    new.write.mode("append").parquet(folder)
    rows = sorted(tuple(r) for r in read_events_table(spark, folder).collect())
    # The older producer's file has no device_type: it reads as null; the unknown field is dropped.
    assert rows == [("page_view", 1, "/a", "b1", T0, "US", None), ("page_view", 2, "/b", "b2", T0, "DE", "mobile")]


def test_command_line_runner(spark, data_root, tmp_path):
    from clickpulse.__main__ import main, resolve
    from clickpulse.plans import events

    assert resolve("events.top_pages") is events.top_pages
    with pytest.raises(SystemExit):
        resolve("nowhere.top_pages")
    with pytest.raises(SystemExit):
        resolve("events.no_such_job")
    with pytest.raises(SystemExit):
        resolve("raw.distinct_messages")
    out = str(tmp_path / "top")
    assert main(["events.top_pages", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 5


def test_user_id_is_computed_once(spark):
    validated = validate_events(decode_events(envelopes(spark, ['{"user_id":1,"country":"US"}'])))
    counts = validated.where("is_valid and user_id > 5").groupBy("country").count()
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("decimal(38,18)") == 1 and plan.count("from_json") == 1
