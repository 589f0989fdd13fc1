"""Run one job from the command line.

    python -m scrubline JOB TABLES_DIR [--output PATH] [--show N]

Without ``--output`` the first N rows of the result are printed; with it the
result is written as parquet to PATH (which must not exist yet). ``python -m
scrubline --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from scrubline.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m scrubline", description="Audit and clean the store tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result as parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not args.job or not args.tables:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"scrubline-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
