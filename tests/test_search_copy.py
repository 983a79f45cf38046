"""One copy of the events that serves searches by page, by user and by time."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickpulse.plans import tables
from clickpulse.plans.events import stored_events
from clickpulse.session import new_run_dir
from clickpulse.sources.tables import write_search_copy
from tests.frames import assert_matches, duck


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_searches_match_duckdb_sql(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_matches(tables.lookup_by_page_user_or_time(spark, sf_dir), tables.LOOKUP_BY_PAGE_USER_OR_TIME_SQL, duck(sf_dir))


def test_each_search_skips_most_row_groups(spark, data_root):
    events = stored_events(spark, f"{data_root}/sf0.1")
    path = f"{new_run_dir(spark, 'search-copy-test')}/copy"
    write_search_copy(events, path, row_group_bytes=16 << 10)
    copy = spark.read.parquet(path)
    assert copy.exceptAll(events).isEmpty() and copy.count() == events.count()
    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        names = meta.schema.to_arrow_schema().names
        for g in range(meta.num_row_groups):
            groups.append({n: meta.row_group(g).column(i).statistics for i, n in enumerate(names)})
    assert len(groups) > 50
    middle = events.agg(*(F.percentile_approx(c, 0.4).alias(c) for c in ("user_id", "timestamp"))).first()
    wanted = {"page_url": "/page/2", "user_id": middle.user_id, "timestamp": middle.timestamp}
    for column, value in wanted.items():
        read = 0
        for stats in groups:
            low, high = stats[column].min, stats[column].max
            if low is None:  # a page's address was too long to be noted
                read += 1
                continue
            if column == "timestamp":
                low, high = low.replace(tzinfo=None), high.replace(tzinfo=None)
            read += low <= value <= high
        assert 0 < read <= 0.3 * len(groups), (column, read, len(groups))
