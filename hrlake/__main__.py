"""Command-line entry for the warehouse jobs, for use with spark-submit.

    python -m hrlake load --warehouse ROOT --upload departments=PATH --upload jobs=PATH ...
    python -m hrlake backup --warehouse ROOT [--day YYYY-MM-DD]
    python -m hrlake restore --warehouse ROOT [--day YYYY-MM-DD] [--mode append|overwrite]
    python -m hrlake build-reports --warehouse ROOT [--tag rdz|<NA>] [--year 2021]

Each prints one JSON line per table or report and exits non-zero when any
table failed.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import sys

from pyspark.sql import SparkSession

from hrlake.plans import jobs
from hrlake.plans.warehouse import LANDING_DB, REPORT_DB, Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="hrlake")
    p.add_argument("--warehouse", required=True, help="root folder of the warehouse tables and snapshots")
    p.add_argument("--landing-db", default=LANDING_DB)
    p.add_argument("--report-db", default=REPORT_DB)
    sub = p.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load", help="truncate-and-load landing tables from CSV uploads")
    load.add_argument("--upload", action="append", default=[], metavar="OBJECT=PATH", required=True)
    backup = sub.add_parser("backup", help="write dated Avro snapshots of the landing tables")
    backup.add_argument("--day")
    restore = sub.add_parser("restore", help="restore the landing tables from one day's snapshots")
    restore.add_argument("--day")
    restore.add_argument("--mode", choices=["append", "overwrite"], default="append")
    build = sub.add_parser("build-reports", help="rebuild the stored reports selected by tag")
    build.add_argument("--tag", default="rdz")
    build.add_argument("--year", type=int, default=2021)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"hrlake-{args.job}").getOrCreate()
    wh = Warehouse(spark, args.warehouse, args.landing_db, args.report_db)
    if args.job == "load":
        uploads = dict(item.split("=", 1) for item in args.upload)
        outcomes = jobs.load_all(wh, uploads)
    elif args.job == "backup":
        outcomes = jobs.backup_all(wh, args.day)
    elif args.job == "restore":
        outcomes = jobs.restore_all(wh, args.day, args.mode)
    else:
        outcomes = jobs.build_reports(wh, args.tag, args.year)
    for o in outcomes:
        print(json.dumps(dataclasses.asdict(o)))
    return 1 if any(getattr(o, "error", None) for o in outcomes) else 0


if __name__ == "__main__":
    sys.exit(main())
