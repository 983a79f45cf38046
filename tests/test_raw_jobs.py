"""Jobs over the raw event topic against DuckDB reference queries."""

import pytest

from clickpulse.plans import raw
from tests.frames import assert_matches, duck

CASES = [
    (raw.decode_events, raw.DECODE_EVENTS_SQL, ()),
    (raw.validate_events, raw.VALIDATE_EVENTS_SQL, ()),
    (raw.rekey_by_country, raw.REKEY_BY_COUNTRY_SQL, ()),
    (raw.normalize_timestamps, raw.NORMALIZE_TIMESTAMPS_SQL, ()),
    (raw.dead_letter_records, raw.DEAD_LETTER_RECORDS_SQL, ("timestamp",)),
    (raw.dead_letters_field_listing, raw.DEAD_LETTERS_FIELD_LISTING_SQL, ()),
    (raw.country_window_counts, raw.COUNTRY_WINDOW_COUNTS_SQL, ()),
    (raw.country_event_rates, raw.COUNTRY_EVENT_RATES_SQL, ()),
    (raw.legacy_key_country_rates, raw.LEGACY_KEY_COUNTRY_RATES_SQL, ()),
    (raw.window_count_reconciliation, raw.WINDOW_COUNT_RECONCILIATION_SQL, ()),
    (raw.keyed_record_audit, raw.KEYED_RECORD_AUDIT_SQL, ()),
    (raw.daily_quality_summary, raw.DAILY_QUALITY_SUMMARY_SQL, ()),
    (raw.ingest_reconciliation, raw.INGEST_RECONCILIATION_SQL, ()),
    (raw.late_event_report, raw.LATE_EVENT_REPORT_SQL, ()),
    (raw.duplicate_event_report, raw.DUPLICATE_EVENT_REPORT_SQL, ()),
    (raw.schema_version_mix, raw.SCHEMA_VERSION_MIX_SQL, ()),
    (raw.timestamp_format_mix, raw.TIMESTAMP_FORMAT_MIX_SQL, ()),
    (raw.broken_message_report, raw.BROKEN_MESSAGE_REPORT_SQL, ()),
    (raw.dau_per_block, raw.DAU_PER_BLOCK_SQL, ()),
    (raw.dau_overcount_audit, raw.DAU_OVERCOUNT_AUDIT_SQL, ()),
    (raw.rejected_country_values, raw.REJECTED_COUNTRY_VALUES_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, scale, job, sql, ignore):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(job(spark, sf_dir), sql, duck(sf_dir), ignore=ignore)


def test_dead_letter_time_is_whole_seconds(spark, data_root):
    out = raw.dead_letter_records(spark, f"{data_root}/sf0.001")
    assert out.where("timestamp IS NULL OR timestamp <> date_trunc('second', timestamp)").count() == 0


def test_reports_from_the_message_table(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from clickpulse.operators import audits, metrics
    from clickpulse.plans.messages import read_message_table, write_message_table

    sf_dir = f"{data_root}/odd"
    write_message_table(spark, f"{sf_dir}/raw_messages.parquet", str(tmp_path / "messages"))
    table = read_message_table(spark, str(tmp_path / "messages"))
    con = duck(sf_dir)
    valid = table.where("is_valid")
    assert_matches(metrics.country_event_rates(valid.select("record_ts", "country")), raw.COUNTRY_EVENT_RATES_SQL, con)
    assert_matches(
        audits.daily_quality_summary(table.select("record_ts", "error_code")), raw.DAILY_QUALITY_SUMMARY_SQL, con
    )
    assert table.count() == table.select("src_partition", "src_offset").distinct().count()
    assert table.where(F.col("is_valid") & F.col("value").isNotNull()).count() == 0
