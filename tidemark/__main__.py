"""Run one job from the command line and write its result as Parquet.

    python -m tidemark <job> <data_dir> <output_dir> [--partitions N]
    python -m tidemark --list

``<job>`` is the name of a job function in ``tidemark.plans`` (for example
``sliding_top_urls``); ``<data_dir>`` holds the ``<table>.parquet`` inputs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidemark.plans import approx, clicks, joins, lateness, layout, levels, running, text, timers, traffic, warehouse
from tidemark.plans import windows

MODULES = [windows, running, timers, lateness, clicks, text, traffic, levels, warehouse, joins, layout, approx]


def jobs() -> dict:
    """Every job: public functions of the plan modules taking ``(spark, data_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job and write Parquet.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--partitions", type=int, default=None, help="number of output files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.output_dir:
        parser.error("give a known job, a data folder and an output folder (see --list)")
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.partitions:
        result = result.repartition(args.partitions)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
