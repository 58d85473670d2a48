"""Run one job over a folder of tables and write its result as Parquet.

    python -m layerflow trips.trip_route_totals_batch /data/tables /data/out/route_totals

The job is ``<module>.<function>`` of ``layerflow.plans``. The session comes
from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module, _, function = job.rpartition(".")
    if not module:
        raise SystemExit("give the job as <module>.<function>, for example trips.trip_route_totals_batch")
    return getattr(importlib.import_module(f"layerflow.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m layerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in layerflow.plans")
    parser.add_argument("tables", help="folder holding one Parquet file per input table")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output (default: errorifexists)")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"layerflow {args.job}").getOrCreate()
    job(spark, args.tables).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
