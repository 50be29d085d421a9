"""Run one job from the command line.

    spark-submit --py-files equilake.zip equilake/__main__.py JOB DATA_DIR [--out PATH] [--show N]
    python -m equilake JOB DATA_DIR [--out PATH] [--show N]

JOB is a function name of :mod:`equilake.jobs` (``python -m equilake --list``
prints them).  The result is written as Parquet to ``--out`` when given,
else its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from equilake import jobs

HELPERS = {"register_raw", "batch_stamp", "pair_blocks", "stream_folder"}


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="equilake", description="Run one equilake job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name (see --list) and the folder holding the tables")
    spark = SparkSession.builder.appName(f"equilake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
