"""Run one batch job and write its result: ``spark-submit -m feedpulse JOB TABLES OUT``.

``TABLES`` is the folder holding the Parquet tables, ``OUT`` where the
result goes (Parquet, replacing what is there).  ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedpulse.plans import catalog
from feedpulse.session import drop_intermediate


def main(argv: list[str] | None = None) -> None:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="feedpulse", description="Run a feedpulse batch job.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if not (args.tables and args.out):
        parser.error("give the tables folder and the output path")
    spark = SparkSession.builder.appName(f"feedpulse-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)
    drop_intermediate(spark)


if __name__ == "__main__":
    main()
