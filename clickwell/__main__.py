"""Run one job from the command line.

    python -m clickwell <job> <data folder> [--output PATH] [--show N] [--master URL]

The result is written as Parquet to ``--output`` when given, otherwise its
first ``--show`` rows are printed. Under spark-submit leave ``--master`` out.
"""

from __future__ import annotations

import argparse

from clickwell.plans import JOBS
from clickwell.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickwell", description="Run a clickwell job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", help="Spark master URL (omit under spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
