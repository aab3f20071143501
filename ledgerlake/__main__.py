"""Run one job: ``python -m ledgerlake <module>.<job> <feeds_root> [--show N] [--conf key=value ...]``.

``<module>`` is one of the ``ledgerlake.jobs`` modules (warehouse, customers, reports,
models, graph, loads, streams), e.g. ``loads.refresh_warehouse``. The job publishes
its tables under ``ledgerlake.output.dir``; ``--show`` prints the first rows of its result.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and print or compute its result."""
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__)
    parser.add_argument("job", help="module.function under ledgerlake.jobs, e.g. loads.refresh_warehouse")
    parser.add_argument("root", help="folder holding the landed feeds")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerlake.jobs.{module_name}"), function_name)
    builder = SparkSession.builder.appName(f"ledgerlake {args.job}")
    for setting in args.conf:
        key, _, value = setting.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.root)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.format("noop").mode("overwrite").save()


if __name__ == "__main__":
    main()
