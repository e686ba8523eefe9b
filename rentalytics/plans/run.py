"""Run one job over a folder of raw tables and write its result as Parquet.
The cleaning jobs write their clean tables to the output folder instead, and
jobs that store further tables put them there, beside the ``result``.

    spark-submit --py-files rentalytics.zip rentalytics/plans/run.py property_demand /data/market /out/demand
    python -m rentalytics.plans.run --list

Jobs are the public functions of the ``*_jobs`` modules; each takes the
session and the table folder.  The session comes from ``spark-submit`` (or a
local default), so its settings stay the caller's.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentalytics.plans import (
    cleaning_jobs,
    demand_jobs,
    file_jobs,
    history_jobs,
    pricing_jobs,
    report_jobs,
    review_jobs,
    stored_jobs,
    supply_jobs,
)

JOB_MODULES = (cleaning_jobs, demand_jobs, pricing_jobs, supply_jobs, review_jobs, history_jobs,
               file_jobs, stored_jobs, report_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder for the result")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--mode", default="errorifexists",
                        help="write mode for the output (default: errorifexists)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"rentalytics-{args.job}").getOrCreate()
    job = jobs[args.job]
    output = args.output
    if "dst" in inspect.signature(job).parameters:
        result = job(spark, args.tables, dst=output, mode=args.mode)
        if job.__module__ == file_jobs.__name__:
            return
        output = f"{output.rstrip('/')}/result"
    else:
        result = job(spark, args.tables)
    result.write.mode(args.mode).parquet(output)


if __name__ == "__main__":
    main()
