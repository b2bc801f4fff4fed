"""Command line: run a whole refresh, or one job, and write or show its result.

    python -m tillroll refresh --raw /data/raw --warehouse /data/warehouse
    python -m tillroll run reorder_recommendations --raw /data/raw --out /data/reports/reorder
    python -m tillroll rebuild-mart --warehouse /data/warehouse
    python -m tillroll report --warehouse /data/warehouse --out /data/reports
    python -m tillroll list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tillroll import jobs
from tillroll.plans.publishing import publish_reports
from tillroll.plans.warehouse import rebuild_mart, refresh_warehouse
from tillroll.session import RECOMMENDED_CONF
from tillroll.sources import RawTables, Warehouse


def job_names() -> list[str]:
    return sorted(name.removeprefix("run_") for name in dir(jobs) if name.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="recreate every layer from the raw inputs")
    refresh.add_argument("--raw", required=True, help="folder with src_<name>.parquet")
    refresh.add_argument("--warehouse", required=True, help="root folder of the layers")
    refresh.add_argument("--load-ts", default=None, help="load time stamped on the mart (default: now)")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name", choices=job_names())
    run.add_argument("--raw", required=True)
    run.add_argument("--out", default=None, help="write the result as Parquet here (default: show it)")
    rebuild = sub.add_parser("rebuild-mart", help="replace the mart of a loaded warehouse from its clean tables")
    rebuild.add_argument("--warehouse", required=True)
    rebuild.add_argument("--load-ts", default=None)
    report = sub.add_parser("report", help="write all dashboard reports from the mart of a loaded warehouse")
    report.add_argument("--warehouse", required=True)
    report.add_argument("--out", required=True, help="new folder for one table per report")
    report.add_argument("--category", default=None, help="category of the product reports (default: the best-selling)")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    builder = SparkSession.builder.appName(f"tillroll-{args.command}").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.command == "refresh":
        mart = refresh_warehouse(RawTables(spark, args.raw), Warehouse(spark, args.warehouse), args.load_ts)
        print(f"mart rows: {mart.count()}")
        return 0
    if args.command == "rebuild-mart":
        print(f"mart rows: {rebuild_mart(Warehouse(spark, args.warehouse), args.load_ts).count()}")
        return 0
    if args.command == "report":
        loaded = Warehouse(spark, args.warehouse).read("dm", "finalmart")
        publish_reports(loaded, args.out, args.category).show(50, truncate=False)
        return 0
    result = getattr(jobs, f"run_{args.name}")(spark, args.raw)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
