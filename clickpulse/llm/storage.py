"""Tables the corpus operators read, and intermediate tables they write to the shared folder."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import new_run_dir
from clickpulse.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Used where a result is needed more than once, or to cut a loop's lineage: every executor can
    read the files, so a lost executor costs no recomputation of what led to them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def process_cache(name: str) -> dict:
    """A dict that lives as long as the Python worker process and is shared by the tasks it runs."""
    return vars(sys.modules["__main__"]).setdefault(f"clickpulse_{name}", {})


def set_aside(docs: DataFrame, **own: Column) -> DataFrame:
    """All columns of ``docs`` as one, named ``row``, beside our own, so that no names clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(c.alias(name) for name, c in own.items()))


def put_back(df: DataFrame, docs: DataFrame, **added: Column) -> DataFrame:
    """The columns of ``docs`` out of ``row`` again, with ``added`` ones in place of those of the same names."""
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return df.select(*kept, *(c.alias(name) for name, c in added.items()))
