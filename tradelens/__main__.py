"""Command line: run one named query or the whole analysis over a folder.

    python -m tradelens pair_performance /data/fx --output /out/pairs --format csv
    python -m tradelens analysis_run /data/fx --output /out/run-2024-12-31
    python -m tradelens dashboard_refresh /data/fx --output /shared/dashboard
    python -m tradelens --list

Run it with ``python`` where PySpark is installed, or pass this file to
``spark-submit``; the session picks up the cluster settings it is started with.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradelens.plans import dashboard, jobs, queries
from tradelens.session import build_session
from tradelens.sources.sinks import csv_sink, parquet_sink

HELPERS = {"trade_log", "normalized_trades", "scenarios", "price_bars", "tagged_trades", "run_folder"}


def query_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == queries.__name__ and name not in HELPERS)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name, or analysis_run")
    parser.add_argument("input", nargs="?", help="folder holding the source tables")
    parser.add_argument("--output", help="where to write the result (overwritten)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return 0
    if not args.input:
        parser.error("the input folder is required")
    spark = build_session()
    if args.query == "analysis_run":
        if not args.output:
            parser.error("analysis_run needs --output for its run folder")
        status = jobs.analysis_run(spark, args.input, args.output)
        status.show(truncate=False)
        return 0 if all(r["Status"] == "SUCCEEDED" for r in status.collect()) else 1
    if args.query == "dashboard_refresh":
        if not args.output:
            parser.error("dashboard_refresh needs --output for the dashboard's folder")
        dashboard.dashboard_refresh(spark, args.input, args.output).show(truncate=False)
        return 0
    if args.query not in query_names():
        parser.error(f"unknown query {args.query}; use --list")
    result = getattr(queries, args.query)(spark, args.input)
    if args.output:
        (csv_sink if args.format == "csv" else parquet_sink)(result, args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
