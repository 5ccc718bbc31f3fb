"""Command line: run a report or job on a folder of raw extracts.

    python -m orderlens list
    python -m orderlens run top_demand_cancelled_products /data/extracts [--output /data/out/top --format csv]
    python -m orderlens refresh /data/extracts /data/fulfilment [--csv]

``run`` prints the result (or writes it with ``--output``); ``refresh`` runs
the bronze load, silver load, gold views and CSV export into a target
folder.  ``--master`` picks the Spark master; on a cluster the session's
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.plans import refresh
from orderlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("source", help="folder of raw extracts")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--rows", type=int, default=50, help="rows to print")
    full = sub.add_parser("refresh", help="bronze load, silver load, gold views and CSV export")
    full.add_argument("source")
    full.add_argument("target")
    full.add_argument("--csv", action="store_true", help="the raw extracts are CSV files")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(args.master)
    if args.command == "run":
        if args.name not in job_names():
            parser.error(f"unknown report or job {args.name!r}; see 'list'")
        result = getattr(jobs, args.name)(spark, args.source)
        if args.output:
            writer = result.write.mode("overwrite")
            if args.format == "csv":
                writer.option("header", True).csv(args.output)
            else:
                writer.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
        return 0
    refresh.refresh_all(spark, args.source, args.target, fmt="csv" if args.csv else "parquet").show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
