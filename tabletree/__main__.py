"""Run one job from the command line and show or save its result.

    python -m tabletree <module>.<job> <folder of tables> [--param value ...] [--out path] [--rows n]

For example ``python -m tabletree classify.classify_trips /data/tables --seed 7``
or ``python -m tabletree trips.profile_table /data/tables --out /data/reports/profile``.
Parameter values are read as Python literals when they parse as one
(``--depth 5``, ``--depths "(5, 10)"``) and as text otherwise.
"""

from __future__ import annotations

import argparse
import ast
import importlib
import sys


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabletree", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function under tabletree.jobs, e.g. classify.classify_trips")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args, rest = parser.parse_known_args(argv)
    if len(rest) % 2:
        parser.error("job parameters come in --name value pairs")
    params = {rest[i].lstrip("-").replace("-", "_"): _value(rest[i + 1]) for i in range(0, len(rest), 2)}
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tabletree.jobs.{module_name}"), function_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabletree {args.job}").getOrCreate()
    result = job(spark, args.folder, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
