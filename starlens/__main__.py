"""Run one job and write its result as Parquet.

    python -m starlens QUERY FOLDER OUTPUT [--master local[*]]

QUERY is a job name from ``starlens.jobs`` (``python -m starlens --list``
prints them), FOLDER holds the input tables as ``<table>.parquet`` and OUTPUT
is the folder the result is written to (replaced if present).
"""

from __future__ import annotations

import argparse
import inspect

from starlens import jobs
from starlens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starlens", description="Run a starlens job.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    parser.add_argument("--as-of", default=None, help="reference date of a report, YYYY-MM-DD (default: today)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not (args.query and args.folder and args.output):
        parser.error("QUERY, FOLDER and OUTPUT are required")
    if args.query not in job_names():
        parser.error(f"unknown query {args.query!r}; use --list")
    job = getattr(jobs, args.query)
    if args.as_of and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.query} has no reference date")
    spark = build_session(args.master or "local[*]")
    result = job(spark, args.folder, **({"as_of": args.as_of} if args.as_of else {}))
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
