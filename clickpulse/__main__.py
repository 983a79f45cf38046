"""Run one job from the command line.

    python -m clickpulse raw.country_event_rates /data/dumps --out /data/reports/rates
    spark-submit clickpulse/__main__.py events.top_pages /data/dumps

The job is ``<module>.<function>`` from ``clickpulse.plans`` (raw, events, rates, dead_letters,
tables, streams). Its result is written as Parquet to ``--out`` (which must not exist yet), or
its first rows are printed. Spark's web UI stays off unless ``--ui`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = ("raw", "events", "rates", "dead_letters", "tables", "streams")


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"job must be <module>.<function> with module one of {', '.join(PLAN_MODULES)}")
    module = importlib.import_module(f"clickpulse.plans.{module_name}")
    function = getattr(module, function_name, None)
    defined_here = getattr(function, "__module__", None) == module.__name__
    if function is None or function_name.startswith("_") or not callable(function) or not defined_here:
        raise SystemExit(f"no job {function_name!r} in clickpulse.plans.{module_name}")
    return function


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickpulse", description="Run one clickpulse job.")
    parser.add_argument("job", help="<module>.<function>, e.g. raw.country_event_rates")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    builder = SparkSession.builder.appName(f"clickpulse {args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
