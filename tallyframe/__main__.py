"""Run a job from the command line.

    python -m tallyframe JOB DATA_FOLDER [--out PATH] [--show N] [--master URL]
    python -m tallyframe --list

JOB is the name of a job function (for example ``product_margin``). The
result is written as Parquet to ``--out`` when given, otherwise ``--show``
rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from tallyframe.session import build_session

JOB_MODULES = (
    *(f"tallyframe.plans.{name}" for name in ("orders", "products", "delivery", "quality", "questions", "retail", "journeys",
                                              "reports", "coupons", "corrections", "exports", "forecast")),
    "tallyframe.sources.sql_script", "tallyframe.datasets.enlarge", "tallyframe.streaming.shop_streams", "tallyframe.streaming.reminders")


def jobs() -> dict:
    """Public functions of the job modules that take (spark, folder)."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:1] == ["spark"] and len(params) >= 2 and params[1] in ("root", "folder"):
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description="Run a tallyframe job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset on a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job or missing folder: {args.job}")
    spark = build_session(args.master)
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
