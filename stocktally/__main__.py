"""Command line: run the daily job, from CSV files or landing tables, or any named job.

    python -m stocktally deliveries --csv /data/delivered --output /data/published
    python -m stocktally daily --landing /data/landing --output /data/published
    python -m stocktally job reconcile --landing /data/landing --output /data/reconcile
    python -m stocktally jobs
"""

from __future__ import annotations

import argparse
import inspect

from stocktally.plans import queries
from stocktally.plans.daily_run import run_daily, run_deliveries
from stocktally.session import build_session
from stocktally.sources.landing import load_landing


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stocktally")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="validate, stage, reconcile and publish every business date")
    daily.add_argument("--landing", required=True)
    daily.add_argument("--output", required=True)
    deliveries = sub.add_parser("deliveries", help="the same, from a folder of delivered CSV files")
    deliveries.add_argument("--csv", required=True)
    deliveries.add_argument("--output", required=True)
    job = sub.add_parser("job", help="run one named job and write its result as Parquet")
    job.add_argument("name", choices=job_names())
    job.add_argument("--landing", required=True)
    job.add_argument("--output", required=True)
    sub.add_parser("jobs", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name in job_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    spark = build_session("stocktally", args.master)
    if args.command in ("daily", "deliveries"):
        if args.command == "daily":
            log = run_daily(spark, load_landing(spark, args.landing), args.output)
        else:
            log = run_deliveries(spark, args.csv, args.output)
        log.orderBy("business_date").show(1000, truncate=False)
    else:
        getattr(queries, args.name)(spark, args.landing).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
