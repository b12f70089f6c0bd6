"""Run a named job: ``python -m ridelake <job> <data_dir> [--out PATH] [--show N] [--master M]``.

Report jobs also take ``--start-date``, ``--end-date``, ``--provincia`` and ``--jurisdiccion``.

With ``--out`` the result is written as Parquet (replacing PATH); otherwise
the first rows are printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ridelake.plans import jobs

CUT = ("start_date", "end_date", "provincia", "jurisdiccion")
_INPUTS = {"fact", "prepared", "raw", "payloads", "trips", "files", "new_fact_rows"}


def job_names() -> list[str]:
    """Names of the jobs that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _INPUTS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    parser = argparse.ArgumentParser(prog="ridelake", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    for name in CUT:
        parser.add_argument(f"--{name.replace('_', '-')}", help="slice to report on; report jobs only")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[*]")
    parser.add_argument("--conf", action="append", default=[], help="extra session setting key=value")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    job = getattr(jobs, args.job)
    cut = {name: value for name in CUT if (value := getattr(args, name)) is not None}
    params = inspect.signature(job).parameters
    if "cut" not in params and not params.keys() >= cut.keys():
        parser.error(f"{args.job} doesn't report on a slice")
    if ("start_date" in cut) != ("end_date" in cut):
        parser.error("a day range needs both --start-date and --end-date")
    builder = SparkSession.builder.appName(f"ridelake-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result: DataFrame = job(spark, args.data_dir, **cut)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
