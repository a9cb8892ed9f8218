"""Run one job from the command line.

    python -m retailflow JOB ROOT [--out FOLDER] [--show N] [--master URL]

JOB is ``module.function`` from ``retailflow.jobs`` (for example
``reviews.product_summary`` or ``shop.shop_checkout``); ROOT is the folder holding
the source tables. The result is written as Parquet to ``--out`` (a new folder)
or, without it, its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from retailflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="retailflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under retailflow.jobs")
    parser.add_argument("root", help="folder holding the source tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"retailflow.jobs.{module_name}"), function_name)
    spark = build_session(f"retailflow {args.job}", master=args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
