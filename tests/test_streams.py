"""Streams equal their batch counterparts across batch cuts, restarts and retried batches."""

import datetime as dt
import os
import time

from clickpulse.operators.metrics import country_event_rates, dau_by_country, page_visit_counts
from clickpulse.operators.quality import validate_events
from clickpulse.operators.decode import decode_events
from clickpulse.schemas import ENVELOPE
from clickpulse.sources.topics import read_topic_dump
from clickpulse.streaming import merge
from clickpulse.streaming.ingest import  start_ingest_stream

T0 = dt.datetime(2024, 1, 1)


def write_files(spark, folder, batches, schema, start=0):
    """Write each batch of rows as its own Parquet file in ``folder``, in order of modification time."""
    os.makedirs(folder, exist_ok=True)
    staging = folder.rstrip("/") + "_staging"
    for i, rows in enumerate(batches, start=start):
        target = f"{staging}/part-{i:04d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(target)
        (name,) = [n for n in os.listdir(target) if n.endswith(".parquet")]
        final = f"{folder}/batch-{i:04d}.parquet"
        os.replace(f"{target}/{name}", final)
        stamp = time.time() - 1000 + i
        os.utime(final, (stamp, stamp))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def raw_batches(spark, data_root, parts=4):
    """Cut the sf0.001 raw topic into ``parts`` files in broker-time order (copies included)."""
    raw = read_topic_dump(spark, f"{data_root}/sf0.001/raw_messages.parquet").orderBy("record_ts", "src_partition", "src_offset")
    rows = [tuple(r) for r in raw.collect()]
    size = len(rows) // parts + 1
    return [rows[i : i + size] for i in range(0, len(rows), size)]


def _msg(offset, when, country="US"):
    return (None, '{"user_id": 5, "country": "%s"}' % country, when, 0, offset)


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    schema = "country string, window_start timestamp, window_end timestamp, average_events double"
    w = (T0, T0 + dt.timedelta(minutes=5))
    first = spark.createDataFrame([("US", *w, 1.0), ("DE", *w, 0.4)], schema)
    second = spark.createDataFrame([("US", *w, 2.0)], schema)
    root = str(tmp_path / "current")
    merge.merge_rates(spark, second, root, 0)
    merge.merge_rates(spark, first, root, 1)
    merge.merge_rates(spark, first, root, 2)
    assert rows_of(merge.read_current_rates(spark, root)) == [("DE", *w, 0.4), ("US", *w, 2.0)]


def test_load_counts_and_tolerance(spark, tmp_path):
    import pytest

    from clickpulse.streaming.loads import TooManyBrokenMessages, event_load_rows, load_batch

    # Made-up payloads: two that load, one truncated and one with an unreadable time.
    rows = [
        (None, '{"user_id": 3, "country": "XX", "timestamp": 1704067200}', T0, 0, 0),
        (None, '{"event_type": "scroll"}', T0, 0, 1),
        (None, '{"user_id": 3,', T0, 0, 2),
        (None, '{"user_id": 3, "timestamp": "yesterday"}', T0, 0, 3),
    ]
    typed = event_load_rows(spark.createDataFrame(rows, ENVELOPE))
    assert load_batch(typed, str(tmp_path / "t"), 0, str(tmp_path / "c")) == (2, 2)
    loaded = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "t")).drop("batch_id").collect())
    assert loaded == [
        (0, 0, "", 3, "", "", dt.datetime(2024, 1, 1), "XX", None),
        (0, 1, "scroll", 0, "", "", dt.datetime(1970, 1, 1), "", None),
    ]
    with pytest.raises(TooManyBrokenMessages):
        load_batch(typed, str(tmp_path / "t2"), 0, max_broken=1)


def test_a_batch_is_held_once_while_it_is_published(spark, tmp_path):
    src, out = str(tmp_path / "raw"), str(tmp_path / "out")
    before, held = set(spark.sparkContext._jsc.getPersistentRDDs()), []

    def publish(messages, batch_id):
        held.append(set(spark.sparkContext._jsc.getPersistentRDDs()) - before)

    for k in range(2):
        write_files(spark, src, [[(None, '{"user_id":1,"country":"US"}', T0, 0, k)]], ENVELOPE, start=k)
        start_ingest_stream(spark, src, f"{out}/events", f"{out}/dlq", f"{out}/ck", valid_topic=publish)
    assert [len(rdds) for rdds in held] == [1, 1]


def test_messages_without_a_full_key_are_never_taken_for_copies(spark, tmp_path):
    src, out = str(tmp_path / "raw"), str(tmp_path / "out")
    value = '{"user_id":1,"country":"US"}'
    keyless = [(None, value, T0, None, 1), (None, value, T0, 0, None)]
    # Two rows of one message that differ are both kept when they come together; later ones count as copies.
    first = keyless * 2 + [(None, value, T0, 0, 2), ("k", value, T0, 0, 2)]
    for k, rows in enumerate([first, [*keyless, (None, None, T0, 0, 2), (None, None, T0, 0, 3)]]):
        write_files(spark, src, [rows], ENVELOPE, start=k)
        start_ingest_stream(spark, src, f"{out}/events", f"{out}/dlq", f"{out}/ck")
    events, dead = (spark.read.parquet(f"{out}/{name}") for name in ("events", "dlq"))
    got = sorted((r.batch_id, str(r.src_partition), str(r.src_offset)) for r in events.collect())
    assert got == [(0, "0", "2"), (0, "0", "2"), (0, "0", "None"), (0, "None", "1"), (1, "0", "None"), (1, "None", "1")]
    assert [(r.batch_id, r.src_offset) for r in dead.collect()] == [(1, 3)]
