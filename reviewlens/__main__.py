"""Run one job from the command line.

    python -m reviewlens JOB DATA_DIR [--output PATH] [--show N] [--state-dir PATH]
    spark-submit --py-files reviewlens.zip reviewlens/__main__.py JOB DATA_DIR --output PATH

With ``--output`` the result is stored as Parquet at PATH through the safe
replace (the previous table is kept aside); otherwise the first rows are
printed.  The session comes from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewlens import jobs
from reviewlens.sinks import replace_parquet


def job_names() -> list[str]:
    """Names of the jobs that take ``(spark, data_dir)``."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description="Run one reviewlens job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. top_products")
    parser.add_argument("data_dir", help="folder holding product_reviews, taxi_trips and landing_files")
    parser.add_argument("--output", help="store the result as Parquet here (safe replace)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    parser.add_argument("--state-dir", help="folder where a streaming job keeps its state, to resume from later")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    state = {"state_dir": args.state_dir} if args.state_dir else {}
    result = getattr(jobs, args.job)(spark, args.data_dir, **state)
    if args.output:
        stored = replace_parquet(result, args.output)
        print(f"{args.job}: stored {stored.count()} rows at {args.output}")
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
