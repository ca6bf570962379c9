"""Run one job from the command line.

    python -m continuum JOB TABLES_DIR [--output PATH] [--master local[*]]

Without ``--output`` the first rows are shown; with it the result is written as Parquet.
``python -m continuum --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from continuum.plans import dashboard, forecasting, ingest, refresh, storage
from continuum.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (dashboard, forecasting, ingest, refresh, storage):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[name.removesuffix("_job")] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m continuum", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing TABLES_DIR; jobs: {', '.join(sorted(jobs))}")
    spark = spark or build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
