"""Run one named job over a folder of tables and write its result.

    python -m tablescope import /delivered/*.csv --data /data/registry
    python -m tablescope publish --data /data/registry --out /out
    python -m tablescope list
    python -m tablescope run top_conditions --data /data/registry --out /out/top_conditions

The result is written as Parquet (``--format`` picks another Spark writer format).
Jobs that keep state or checkpoints use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablescope.plans import publish
from tablescope.sources import csv_files


def jobs() -> dict:
    from tablescope.plans import (
        analysis_run, approx, condition_sets, consistency, feed, history, imputer, master, network, organisations, periods, profiling, quality, search, trials, views,
    )
    from tablescope.sources import lines, registry
    from tablescope.streaming import feed_stream, ingest

    found = {}
    for module in (trials, profiling, history, feed, quality, approx, network, imputer, analysis_run, master, views, lines,
                   organisations, periods, condition_sets, consistency, search, feed_stream, ingest):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[: code.co_argcount][:2] == ("spark", "base"):
                    found[name] = fn
    for helper in ("read_feed_stream", "read_manifest_stream", "all_records", "exported_trials", "register_views", "studied_conditions"):
        found.pop(helper, None)
    found["load_registry_export"] = registry.load_registry_export
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablescope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    load = sub.add_parser("import", help="turn delivered CSV files into tables")
    load.add_argument("path")
    load.add_argument("--data", required=True, help="folder to write the tables to")
    tables = sub.add_parser("publish", help="write the cleaned, current, historical and rejected records as tables")
    tables.add_argument("--data", required=True, help="folder holding the tables")
    tables.add_argument("--out", required=True, help="folder to write to")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the tables")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--state", help="folder in which a streaming job keeps its place between runs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.command in ("import", "publish"):
        spark = SparkSession.builder.appName(f"tablescope-{args.command}").getOrCreate()
        if args.command == "import":
            csv_files.import_csv(spark, args.path, args.data)
        else:
            publish.publish(spark, args.data, args.out)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"tablescope-{args.job}").getOrCreate()
    state = {"state_dir": args.state} if args.state else {}
    available[args.job](spark, args.data, **state).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
