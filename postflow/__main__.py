"""Run one job from the command line.

    python -m postflow plans.reports.report_suite /data/posts --rows 20
    python -m postflow plans.feed_jobs.feed_to_table /data/posts --out /data/out/table

The job is named by its module path below `postflow` and function name; it
is called with the session and the data folder.  The result is shown, or
written as Parquet with `--out`.
"""

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv=None):
    parser = argparse.ArgumentParser(prog="python -m postflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function below postflow, e.g. plans.reports.report_suite")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of showing it")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"postflow.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"postflow {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
