"""Run one job from the command line.

    python -m paylens executive_summary /data/fx --output /marts/executive_summary
    python -m paylens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from paylens import jobs
from paylens.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paylens", description="Run a paylens job on a folder of source tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. executive_summary")
    parser.add_argument("source_dir", nargs="?", help="folder holding payments.parquet, client_accounts.parquet, ...")
    parser.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--shared", help="folder that all executors reach, where spark.checkpoint.dir names none")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job!r}")
    spark = build_session(args.master, f"paylens-{args.job}", shared=args.shared)
    result = known[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
