"""Run one job on a folder of tables from the command line.

    python -m eventide JOB FOLDER [--out PATH] [--format parquet] [--show N]
    python -m eventide --list

``JOB`` is a job name such as ``late_data_audit`` (``--list`` prints them).
Without ``--out`` the first rows are shown; with it the whole result is
written to ``PATH`` (which must not exist yet).  Jobs that need connection
settings (database jobs) are called from Python instead.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

from pyspark.sql import DataFrame

import eventide.plans
from eventide.session import build_session


def jobs() -> dict[str, object]:
    """Every job of :mod:`eventide.plans` callable as ``job(spark, folder)`` returning a DataFrame."""
    found = {}
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        module = importlib.import_module(f"eventide.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns = inspect.signature(fn).return_annotation
            if [p.name for p in required] == ["spark", "source"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m eventide", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        width = max(len(name) for name in available)
        for name in sorted(available):
            summary = (available[name].__doc__ or "").strip().splitlines()[:1]
            print(f"{name:<{width}}  {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(available)[:5])}, ...) and a folder")
    spark = build_session(args.master, f"eventide-{args.job}")
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
