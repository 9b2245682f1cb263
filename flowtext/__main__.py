"""Run one job from the command line.

    python -m flowtext <job> <data_dir> [--output PATH] [--rows N]

``<job>`` is a job function name from ``flowtext.plans`` (for example
``attack_category_counts``); ``python -m flowtext --list`` prints them. The
result is written as Parquet to ``--output`` when given, otherwise its first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flowtext import workspace
from flowtext.plans import documents, embeddings, emails, flow_models, flows, posts, scores, sentiment

MODULES = (flows, flow_models, scores, posts, sentiment, emails, documents, embeddings)


def jobs() -> dict:
    """Public plan functions whose first two parameters are ``spark`` and ``data_dir``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = fn.__annotations__.get("return")
            if params[:2] == ["spark", "data_dir"] and returns in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flowtext", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"flowtext-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=80)
    workspace.remove_intermediates(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
