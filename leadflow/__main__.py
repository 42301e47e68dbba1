"""Command line: run one job and write its result.

    python -m leadflow JOB SOURCE_DIR [--period yyyyMM] [--out PATH] [--format parquet|csv|json]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from leadflow import jobs
from leadflow.config import DEFAULT_CONFIG
from leadflow.session import apply_recommended


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadflow")
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--period", default=DEFAULT_CONFIG.period)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"leadflow-{args.job}").getOrCreate()
    apply_recommended(spark)
    cfg = DEFAULT_CONFIG.for_period(args.period)
    df = getattr(jobs, args.job)(spark, args.source_dir, cfg)
    if args.out:
        df.write.mode("overwrite").format(args.format).option("header", "true").save(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
