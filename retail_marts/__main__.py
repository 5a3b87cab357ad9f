"""Run a job from the command line.

    python -m retail_marts --list
    python -m retail_marts customer_metrics /data/raw --out /data/marts/customer_metrics
    python -m retail_marts store_metrics /data/raw --show 20

Without ``--out`` the first rows are printed. Jobs that keep state need the
session's ``spark.checkpoint.dir``; pass ``--checkpoint-dir`` when the cluster
configuration does not name one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retail_marts import jobs
from retail_marts.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retail_marts", description="Run a retail_marts job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the raw_*.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result here as Parquet, replacing earlier output")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for state and checkpoints")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job name from --list and the folder of raw tables")

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, **conf)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
