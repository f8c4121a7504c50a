"""Run one job from the command line and write its result as Parquet.

    python -m cadence <job> <tables-folder> <output-folder>
    python -m cadence --list

On a cluster, submit with ``spark-submit --py-files cadence.zip`` and the same
arguments; the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from cadence.plans import event_log_jobs, feed_jobs, model_jobs, question_jobs, song_jobs

_MODULES = (event_log_jobs, feed_jobs, model_jobs, question_jobs, song_jobs)


def available_jobs() -> dict:
    """Every job function of (spark, folder) returning a DataFrame in the plans
    modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cadence", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.folder or not args.output:
        parser.error("give a known job, an input folder and an output folder")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"cadence-{args.job}").getOrCreate()
    try:
        jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
