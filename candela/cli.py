"""Command line: run one job and show or save its result.

    python -m candela dashboard_candles --tables /data/tables --param symbol=ETH-USD --param hours=12
    python -m candela compact --table /data/trades_stream --param before_hour_id=2026040118
    python -m candela ingest --conf spark.candela.ingest.target=... --conf spark.candela.ingest.checkpoint=...
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from candela.plans import file_views, log_views, producer, streaming_jobs, table_jobs, table_views, upkeep

_MODULES = (table_views, log_views, file_views, producer, streaming_jobs, table_jobs)


def table_jobs_by_name() -> dict:
    """Jobs taking ``(spark, tables_dir, ...)``, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    jobs = table_jobs_by_name()
    parser = argparse.ArgumentParser(prog="candela", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="a job name, 'compact' or 'ingest'; 'list' shows the jobs")
    parser.add_argument("--tables", help="folder holding the tables")
    parser.add_argument("--table", help="path of a stored trade table (compact)")
    parser.add_argument("--param", action="append", default=[], help="name=value, JSON values allowed")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(jobs) + ["compact", "ingest"]))
        return
    builder = SparkSession.builder.appName(f"candela-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    params = {k: _value(v) for k, _, v in (p.partition("=") for p in args.param)}
    if args.job == "ingest":
        from candela.streaming.ingest import start_ingest_from_settings

        start_ingest_from_settings(spark, **params).awaitTermination()
        return
    if args.job == "compact":
        result = upkeep.compact(spark, args.table, **params)
    elif args.job in jobs:
        result = jobs[args.job](spark, args.tables, **params)
    else:
        parser.error(f"unknown job {args.job!r}; 'list' shows the jobs")
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
