"""Runs one job from the command line.

    python -m vitalake JOB TABLES_FOLDER [--out FOLDER] [--master local[8]]

JOB is a job function name from ``vitalake.jobs`` (for example ``curate_daily_workouts``
or ``run_daily_append``). The result is written as Parquet to ``--out`` when given,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from vitalake.jobs import reports, runs, streams, zones
from vitalake.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (zones, reports, runs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="vitalake", description="Run one vitalake job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder of <table>.parquet raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
