"""Run one job from the command line and save or show its result.

    python -m propensa JOB BASE_DIR [--out PATH] [--format parquet|csv|json] [--show N]

JOB is ``module.function`` under ``propensa.plans`` (for example
``monitoring.psi`` or ``ranking.replica_export``); BASE_DIR holds the input
tables. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from propensa.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m propensa", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function under propensa.plans, e.g. monitoring.psi")
    parser.add_argument("base_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    if not module_name:
        parser.error("JOB must be module.function")
    job = getattr(importlib.import_module(f"propensa.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    result = job(spark, args.base_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
