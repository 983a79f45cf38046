"""Stored tables: readers with declared schemas, and the layouts that make scans cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import DAU, EVENTS_TABLE


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder: ``<dir>/<name>.parquet`` (a file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored events table (seven columns)."""
    return spark.read.schema(EVENTS_TABLE).parquet(path)


def read_dau_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Stored partial daily-active-user rows, several per day and country."""
    return spark.read.schema(DAU).parquet(path)


def write_day_sorted(
    events: DataFrame,
    path: str,
    time_col: str = "timestamp",
    sort_keys: tuple[str, ...] = ("country", "user_id"),
    tie_breakers: tuple[str, ...] = ("button_id",),
) -> None:
    """Write events split by UTC day, each file sorted by time, country and user.

    Range partitioning on the full sort key gives every task a contiguous slice of time (a busy
    day or a very active user is spread over several tasks, since the key is fine-grained, and the
    tie-breakers split even rows that share time, country and user), and the sort inside each task
    orders each day's file, so Parquet min/max statistics on time let a range scan skip row groups;
    the day folders let it skip whole days. ``path`` must not exist yet (compaction writes each
    rewrite to a new version folder).
    """
    keys = (time_col, *sort_keys, *tie_breakers)
    dated = events.withColumn("event_date", F.to_date(F.col(time_col)))
    laid_out = dated.repartitionByRange(*keys).sortWithinPartitions("event_date", *keys)
    laid_out.write.mode("errorifexists").partitionBy("event_date").parquet(path)


def write_lookup_copy(
    events: DataFrame,
    path: str,
    sort_keys: tuple[str, ...] = ("event_type", "page_url"),
    bloom_column: str = "page_url",
    tie_breakers: tuple[str, ...] = ("timestamp", "user_id"),
) -> None:
    """Write a copy of events laid out for point lookups on ``sort_keys``.

    Sorting by event_type first makes its min/max statistics selective; ``bloom_column`` gets a
    Bloom filter (its dictionary is switched off, since Parquet writes no Bloom filter for a fully
    dictionary-encoded column chunk). The tie-breakers spread a hot key over several tasks.
    ``path`` must not exist yet.
    """
    laid_out = events.repartitionByRange(*sort_keys, *tie_breakers).sortWithinPartitions(*sort_keys, *tie_breakers)
    (
        laid_out.write.mode("errorifexists")
        .option(f"parquet.bloom.filter.enabled#{bloom_column}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{bloom_column}", "100000")
        .option(f"parquet.enable.dictionary#{bloom_column}", "false")
        .parquet(path)
    )


def _bucket_bounds(events: DataFrame, columns: tuple[str, ...], buckets: int, sample: int) -> dict[str, list]:
    """For each column the values that cut it into ``buckets`` of about as many rows, read from at most ``sample`` rows."""
    rows = events.select(*columns).orderBy(F.xxhash64(*events.columns)).limit(sample).collect()
    bounds = {}
    for column in columns:
        values = sorted(row[column] for row in rows if row[column] is not None)
        bounds[column] = sorted({values[k * len(values) // buckets] for k in range(1, buckets)}) if values else []
    return bounds


def write_search_copy(
    events: DataFrame,
    path: str,
    columns: tuple[str, ...] = ("page_url", "user_id", "timestamp"),
    bits: int = 4,
    sample: int = 10_000,
    row_group_bytes: int = 16 << 20,
) -> None:
    """Write one copy of events in which a filter on any one of ``columns`` skips most of the data.

    Every column is cut into ``2 ** bits`` ranges, and rows follow a Z-order curve over them: the ranges' numbers with
    their bits interleaved. Rows close on the curve are close in every column, so Parquet's min/max
    statistics are narrow for each. The ranges come from a bounded sample, which affects only how well data is
    skipped. Rows of a popular page or user are spread by the other columns. ``path`` must not exist yet.
    """
    bounds = _bucket_bounds(events, columns, 2**bits, sample)
    place = F.lit(0)
    for k, column in enumerate(columns):
        number = sum((F.coalesce(F.col(column) >= F.lit(b), F.lit(False)).cast("int") for b in bounds[column]), F.lit(0))
        for bit in range(bits):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(one, bit * len(columns) + len(columns) - 1 - k))
    order = ["_place", *columns]
    laid_out = events.withColumn("_place", place).repartitionByRange(*order).sortWithinPartitions(*order).drop("_place")
    laid_out.write.mode("errorifexists").option("parquet.block.size", row_group_bytes).parquet(path)
