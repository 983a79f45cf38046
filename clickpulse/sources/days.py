"""Tables that are replaced a day at a time.

The first version holds all days, split by ``event_date``. Replacing a day writes that day alone as a new
version; readers take each day from its newest committed version, so the old day stays readable until the
new one is complete, and other days are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.sources.files import committed_versions, version_path


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_all_days(rows: DataFrame, root: str) -> None:
    """Write ``rows`` (with ``event_date``) as the table's first version."""
    rows.repartition("event_date", F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.partitionBy("event_date").parquet(
        version_path(root, _now())
    )


def replace_day(rows: DataFrame, root: str, day: dt.date) -> None:
    """Replace the rows of ``day`` with ``rows``, which may be empty."""
    rows.where(F.col("event_date") == F.lit(day)).write.parquet(version_path(root, f"{_now()}.{day.isoformat()}"))


def read_days(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The table with every day as last written."""
    whole, *later = committed_versions(spark, root)
    newest = {version.rpartition(".")[2]: version for version in later}
    replaced = [dt.date.fromisoformat(day) for day in newest]
    table = spark.read.schema(schema).parquet(version_path(root, whole)).select(*schema.fieldNames())
    if replaced:
        table = table.where(~F.col("event_date").isin(replaced))
    for version in newest.values():
        table = table.unionByName(spark.read.schema(schema).parquet(version_path(root, version)))
    return table
