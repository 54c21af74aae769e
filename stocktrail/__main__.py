"""Run one job over a tables folder and write its result as Parquet.

    spark-submit --py-files stocktrail.zip stocktrail/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m stocktrail --list

JOB is the name of a job in ``stocktrail.plans`` (for example ``clean_trades`` or
``activity_by_state``); the session comes from the environment (spark-submit or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stocktrail.plans import analytics, cleaning, crawl, dashboard, landing, reports

_MODULES = (reports, analytics, cleaning, landing, crawl, dashboard)


def jobs() -> dict:
    """Every job of ``stocktrail.plans``: public functions taking ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stocktrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"stocktrail-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    result.write.parquet(args.output)
    print(f"{args.job}: {spark.read.parquet(args.output).count()} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
