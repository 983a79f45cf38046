"""Jobs that write tables and topics: round trips and file layout."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickpulse.plans import events, raw, tables
from clickpulse.plans.messages import validated_messages
from tests.frames import assert_matches, duck


def test_published_events_round_trip(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    published = {(r.src_partition, r.src_offset): r for r in tables.publish_valid_events(spark, sf_dir).collect()}
    decoded = raw.decode_events(spark, sf_dir)
    valid = {
        (r.src_partition, r.src_offset): r
        for r in validated_messages(spark, sf_dir).where("is_valid").select("src_partition", "src_offset").distinct().collect()
    }
    assert published.keys() == valid.keys()
    fields = ("event_type", "user_id", "page_url", "button_id", "timestamp", "country", "device_type")
    for r in decoded.where(F.struct("src_partition", "src_offset").isNotNull()).collect():
        key = (r.src_partition, r.src_offset)
        if key not in published:
            continue
        body = json.loads(published[key].value)
        assert set(body) == set(fields)
        assert body == {f: getattr(r, f) for f in fields}
        assert published[key].record_key == r.country


def test_published_rates_round_trip(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    want = {
        (r.country, r.window_start.strftime("%Y-%m-%dT%H:%M:%S")): (r.window_end.strftime("%Y-%m-%dT%H:%M:%S"), r.average_events)
        for r in raw.country_event_rates(spark, sf_dir).collect()
    }
    got = {}
    for r in tables.publish_country_rates(spark, sf_dir).collect():
        body = json.loads(r.value)
        assert r.record_key == f"{body['country']}@{body['window_start']}"
        got[(body["country"], body["window_start"])] = (body["window_end"], body["average_events"])
    assert got == want


def test_published_dead_letters_keep_reason_and_payload(spark, data_root):
    sf_dir = f"{data_root}/odd"
    records = {(r.src_partition, r.src_offset): r for r in raw.dead_letter_records(spark, sf_dir).collect()}
    keys = {(r.src_partition, r.src_offset): r.key for r in raw.rekey_by_country(spark, sf_dir).collect()}
    published = tables.publish_dead_letters(spark, sf_dir).collect()
    assert len(published) == len(records)
    for r in published:
        assert r.record_key == keys[(r.src_partition, r.src_offset)]
        body = json.loads(r.value)
        rec = records[(r.src_partition, r.src_offset)]
        assert body["error_message"] == rec.error_message and body["raw_data"] == rec.raw_data
        assert len(body["timestamp"]) == 19 and body["timestamp"][10] == "T"


def _files(root):
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                yield os.path.join(folder, name)


def test_compaction_layout(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    out = tables.compact_events_table(spark, sf_dir)
    assert_matches(out, tables.COMPACT_EVENTS_TABLE_SQL, duck(sf_dir))
    location = out.inputFiles()[0].split("/event_date=")[0].replace("file:", "")
    assert os.path.exists(os.path.join(location, "_SUCCESS"))
    for path in _files(location):
        day = path.split("event_date=")[1].split("/")[0]
        t = pq.read_table(path).to_pandas()
        keys = list(zip(t["timestamp"], t["country"], t["user_id"]))
        assert keys == sorted(keys)
        assert all(str(ts.date()) == day for ts in t["timestamp"])


def test_time_range_scan_reads_only_its_days(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    out = tables.time_range_scan(spark, sf_dir)
    assert_matches(out, tables.TIME_RANGE_SCAN_SQL, duck(sf_dir))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan or "event_date" in plan.split("PartitionFilters")[1]
    assert "2025-03-10" in plan and "2025-03-16" in plan


def test_lookup_copy_has_bloom_filter_and_sorted_types(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    out = tables.skipping_index_lookup(spark, sf_dir)
    assert_matches(out, tables.SKIPPING_INDEX_LOOKUP_SQL, duck(sf_dir))
    location = out.inputFiles()[0].replace("file:", "").rsplit("/", 1)[0]
    files = sorted(_files(location))
    for path in files:
        assert _bloom_filter_offsets(spark, path, "page_url") and min(_bloom_filter_offsets(spark, path, "page_url")) > 0
        t = pq.read_table(path, columns=["event_type", "page_url"]).to_pandas()
        keys = list(zip(t["event_type"], t["page_url"]))
        assert keys == sorted(keys)


def _bloom_filter_offsets(spark, path, column):
    """Bloom filter offsets of ``column`` in each row group, read from the Parquet footer."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(path), conf)
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        offsets = []
        for block in reader.getFooter().getBlocks():
            for chunk in block.getColumns():
                if chunk.getPath().toDotString() == column:
                    offsets.append(chunk.getBloomFilterOffset())
        return offsets
    finally:
        reader.close()


def test_dashboard_counts_match_charts(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    summary = {r.chart: r.row_count for r in tables.dashboard_refresh(spark, sf_dir).collect()}
    assert summary["top_pages"] == 5
    assert summary["event_types"] == events.event_type_distribution(spark, sf_dir).count()
    assert set(summary) == {"rate_line", "top_pages", "dead_letters", "dau_line", "event_types"}


def test_dead_letter_recovery_and_replay(spark, data_root):
    for scale in ("sf0.001", "odd"):
        sf_dir = f"{data_root}/{scale}"
        assert_matches(tables.dead_letter_recovery(spark, sf_dir), tables.DEAD_LETTER_RECOVERY_SQL, duck(sf_dir))
        assert_matches(tables.replay_dead_letters(spark, sf_dir), tables.REPLAY_DEAD_LETTERS_SQL, duck(sf_dir))


def test_recompaction_switches_to_the_new_version(spark, data_root, tmp_path):
    from clickpulse.sources.files import committed_versions

    source = f"{data_root}/sf0.001/web_events.parquet"
    root = str(tmp_path / "events")
    first = tables.compact_table(spark, source, root)
    second = tables.compact_table(spark, source, root)
    assert first != second and len(committed_versions(spark, root)) == 2
    current = tables.read_compacted(spark, root)
    assert all(second.rsplit("/", 1)[1] in f for f in current.inputFiles())
    assert current.count() == spark.read.parquet(source).count()
    # The first version is left in place for readers that already hold it.
    assert spark.read.parquet(first).count() == current.count()


def test_laid_out_copy_is_reused_until_the_table_changes(spark, data_root, tmp_path):
    from clickpulse.sources.files import committed_versions
    from clickpulse.sources.tables import write_day_sorted

    source = str(tmp_path / "events")
    rows = spark.read.parquet(f"{data_root}/sf0.001/web_events.parquet").limit(50)
    rows.write.parquet(source)
    first = tables.current_copy(spark, source, "copy-test", write_day_sorted)
    assert tables.current_copy(spark, source, "copy-test", write_day_sorted) == first
    assert len(committed_versions(spark, first)) == 1
    rows.write.mode("append").parquet(source)
    second = tables.current_copy(spark, source, "copy-test", write_day_sorted)
    assert second != first and tables.read_compacted(spark, second).count() == 100
