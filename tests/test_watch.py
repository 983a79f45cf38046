"""Lost messages and silent countries, found by streams that are stopped and restarted, against plain Python."""

import datetime as dt
import json
import random

import pytest

from clickpulse.schemas import ENVELOPE
from clickpulse.session import new_run_dir, prepare_session
from clickpulse.sources.topics import read_topic_stream
from clickpulse.streaming import watch

START = dt.datetime(2025, 3, 1)


def feed(spark, path, rows):
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(path)


def made_up_topic(seed: int, messages: int, step_s: int) -> list[tuple]:
    """Messages in time order, some of them invalid, with rising offsets in each of two partitions."""
    draw, at, offsets, rows = random.Random(seed), START, [0, 0], []
    for _ in range(messages):
        at += dt.timedelta(milliseconds=draw.randint(1, 2 * step_s * 1000))
        part = draw.randint(0, 1)
        value = json.dumps({"user_id": draw.choice([1, 1, 1, -1]), "country": draw.choice(["US", "US", "DE", "ZZ"])})
        rows.append((None, value, at, part, offsets[part]))
        offsets[part] += 1
    return rows


@pytest.mark.parametrize("cuts", [(), (40, 41, 90)])
def test_each_lost_message_is_reported_once(spark, cuts):
    prepare_session(spark)
    root = new_run_dir(spark, "lost-test")
    # The last message is lost and exactly ten minutes before it another one was.
    rows = made_up_topic(1, 120, 60)
    rows += [(None, "x", rows[-1][2] + dt.timedelta(minutes=m), 5, m) for m in (1, 11)]
    lost = {r[3:] for r in rows if r[4] % 7 == 3 or r[3] == 5}
    edges = [0, *cuts, len(rows)]
    for a, b in zip(edges, edges[1:]):
        feed(spark, f"{root}/raw", rows[a:b] + rows[a : a + 5])
        feed(spark, f"{root}/published", [r for r in rows[a:b] if r[3:] not in lost] + [rows[a]] * (rows[a][3:] not in lost))
        raw, published = (read_topic_stream(spark, f"{root}/{name}") for name in ("raw", "published"))
        watch.start_lost_message_report(raw, published, f"{root}/lost", f"{root}/checkpoint")
    got = [(r.src_partition, r.src_offset, r.record_ts) for r in spark.read.parquet(f"{root}/lost").collect()]
    latest = rows[-1][2]
    want = [(r[3], r[4], r[2]) for r in rows if r[3:] in lost and latest - r[2] > dt.timedelta(minutes=10)]
    assert sorted(got) == sorted(want) and want


def lost_report(spark, root):
    raw, published = (read_topic_stream(spark, f"{root}/{name}") for name in ("raw", "published"))
    return watch.start_lost_message_report(raw, published, f"{root}/lost", f"{root}/checkpoint")


def test_state_holds_each_waiting_message_once(spark):
    prepare_session(spark)
    root = new_run_dir(spark, "lost-state-test")
    rows = [(None, "x", START + dt.timedelta(minutes=m), 0, m) for m in range(30)]
    feed(spark, f"{root}/raw", rows * 2)
    feed(spark, f"{root}/published", rows * 2)
    states = lost_report(spark, root).lastProgress["stateOperators"]
    # The last message, and those up to ten minutes before it.
    assert [state["numRowsTotal"] for state in states] == [11]


def test_lost_messages_without_a_full_key_or_with_equal_ids(spark):
    prepare_session(spark)
    root = new_run_dir(spark, "lost-keys-test")
    later = START + dt.timedelta(minutes=1)
    keyless = [(None, "x", START, None, 1), (None, "x", START, 0, None)]
    same_id = [(None, "x", START, 0, 2), (None, "x", later, 0, 2)]
    feed(spark, f"{root}/raw", keyless * 2 + same_id + [(None, "x", START + dt.timedelta(hours=1), 0, 3)])
    feed(spark, f"{root}/published", keyless + same_id[:1])
    lost_report(spark, root)
    got = {tuple(r) for r in spark.read.parquet(f"{root}/lost").collect()}
    assert got == {(None, 1, START), (0, None, START), (0, 2, later)}
    assert spark.read.parquet(f"{root}/lost").count() == 3


def silences_of(rows: list[tuple]) -> list[tuple]:
    limit, latest, times = dt.timedelta(minutes=30), max(r[2] for r in rows), {}
    for _, value, at, part, _ in rows:
        event = json.loads(value)
        if event["user_id"] > 0 and event["country"] in ("US", "DE"):
            times.setdefault((part, event["country"]), []).append(at)
    return sorted(
        (*key, a, a + limit) for key, own in times.items() for a, b in zip(own, [*own[1:], latest]) if b - a > limit
    )


@pytest.mark.parametrize("cuts", [(), (1, 30, 31, 60)])
def test_one_alert_per_silence(spark, cuts):
    prepare_session(spark)
    root = new_run_dir(spark, "silence-test")
    rows = made_up_topic(2, 80, 420)
    # Gaps of exactly thirty minutes, which are none, and of a millisecond more.
    valid = json.dumps({"user_id": 1, "country": "DE"})
    at = rows[-1][2]
    for k, gap in enumerate((0, 1_800_000, 1_800_001, 1_800_000)):
        at += dt.timedelta(milliseconds=gap)
        rows.append((None, valid, at, 7, k))
    edges = [0, *cuts, len(rows) - 2, len(rows)]
    for a, b in zip(edges, edges[1:]):
        feed(spark, f"{root}/raw", rows[a:b] + rows[a : a + 1])
        watch.start_silence_alerts(read_topic_stream(spark, f"{root}/raw"), f"{root}/alerts", f"{root}/checkpoint")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/alerts").collect())
    assert got == silences_of(rows) and len(got) > 5


def silence_report(spark, root, *batches):
    for rows in batches:
        feed(spark, f"{root}/raw", rows)
        stream = watch.start_silence_alerts(read_topic_stream(spark, f"{root}/raw"), f"{root}/alerts", f"{root}/checkpoint")
    return stream, sorted(tuple(r) for r in spark.read.parquet(f"{root}/alerts").collect())


def valid_at(minute: int, part: int | None, offset: int | None) -> tuple:
    return (None, json.dumps({"user_id": 1, "country": "DE"}), START + dt.timedelta(minutes=minute), part, offset)


def test_a_late_message_fills_a_gap_and_late_copies_repeat_no_alert(spark):
    prepare_session(spark)
    root = new_run_dir(spark, "silence-late-test")
    first = [valid_at(0, 0, 0), valid_at(25, 1, 0)]
    late = [valid_at(20, 0, 1)]
    _, got = silence_report(spark, root, first, late, [valid_at(45, 0, 2), valid_at(80, 1, 1)], first + late)
    at = START + dt.timedelta(minutes=45)
    assert got == [(0, "DE", at, at + dt.timedelta(minutes=30)), (1, "DE", first[1][2], first[1][2] + dt.timedelta(minutes=30))]


def test_messages_without_a_partition_or_payload(spark):
    prepare_session(spark)
    root = new_run_dir(spark, "silence-keys-test")
    _, got = silence_report(spark, root, [valid_at(0, 0, None), valid_at(5, 0, None), (None, None, START + dt.timedelta(hours=1), None, 1)])
    last = START + dt.timedelta(minutes=5)
    assert got == [(0, "DE", last, last + dt.timedelta(minutes=30))]


def test_sessions_are_merged_before_the_shuffle(spark):
    prepare_session(spark)
    root = new_run_dir(spark, "silence-plan-test")
    stream, _ = silence_report(spark, root, [valid_at(m, 0, m) for m in range(60)])
    plan = stream._jsq.explainInternal(False)
    assert "Python" not in plan and "InPandas" not in plan
    assert "MergingSessions" in plan[plan.index("Exchange") :]
