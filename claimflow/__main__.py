"""Run one batch job and store its result.

Usage::

    python -m claimflow JOB SOURCE_DIR OUT_DIR [--format parquet]
    spark-submit --py-files claimflow.zip claimflow/__main__.py JOB SOURCE_DIR OUT_DIR
    python -m claimflow --list

SOURCE_DIR holds the input tables (auto_fnol.parquet, customers_cdc.parquet,
...); the job's result is written to OUT_DIR, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from claimflow.plans import jobs


def _jobs() -> dict[str, object]:
    """Jobs runnable from the command line: (spark, source_dir) plus defaulted options."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if [p.name for p in params[:2]] != ["spark", "source_dir"]:
            continue
        if any(p.default is inspect.Parameter.empty for p in params[2:]):
            continue
        found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.source_dir or not args.out_dir:
        parser.error("give a job from --list, a source folder and an output folder")
    spark = SparkSession.builder.appName(f"claimflow-{args.job}").getOrCreate()
    available[args.job](spark, args.source_dir).write.format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
