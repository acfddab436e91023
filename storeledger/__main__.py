"""Run one job from the command line.

    python -m storeledger JOB FOLDER [--output PATH] [--show N]

JOB is the name of a job function in ``storeledger.jobs`` or
``storeledger.streaming.jobs`` (for example ``warehouse_run``); FOLDER holds
the raw tables. The result is written as Parquet to PATH, or N rows are shown.
The session comes from the environment (``spark-submit`` settings); it must
set ``spark.checkpoint.dir`` to a shared folder for jobs that store tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from storeledger.jobs import incremental, ingest, quality, reports, warehouse
from storeledger.settings import apply_recommended
from storeledger.streaming import jobs as streams

MODULES = (warehouse, incremental, ingest, reports, quality, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storeledger", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storeledger-{args.job}").getOrCreate()
    apply_recommended(spark)
    result = find_job(args.job)(spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
