"""Run one job from the command line.

    spark-submit --py-files gradelake.zip gradelake/__main__.py run_transcript_batch /data/tables --out /data/ranking
    python -m gradelake course_failure_rate /data/tables --show 20
    python -m gradelake ingest_folder /data/uploads/may --stored /data/april --location /data/may
    python -m gradelake student_gpa /data/may

The job's result is written as Parquet to ``--out`` or shown with ``--show``.
"""

from __future__ import annotations

import argparse
from inspect import isfunction, signature

from pyspark.sql import SparkSession

from gradelake.plans import jobs


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items() if not n.startswith("_") and isfunction(f) and f.__module__ == jobs.__name__)
    parser = argparse.ArgumentParser(prog="gradelake")
    parser.add_argument("job", choices=names)
    parser.add_argument("tables", help="folder holding <table>.parquet inputs, a loaded warehouse or, for ingest_folder, the uploads")
    parser.add_argument("--location", help="where a load leaves its warehouse")
    parser.add_argument("--stored", help="location of the warehouse that ingest_folder adds to")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    places = {k: v for k in ("location", "stored") if (v := getattr(args, k))}
    if unknown := places.keys() - signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")
    spark = SparkSession.builder.appName(f"gradelake-{args.job}").getOrCreate()
    result = job(spark, args.tables, **places)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
