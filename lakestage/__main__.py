"""Run one job from the command line (also through spark-submit).

    python -m lakestage list
    python -m lakestage trial_balance /data/finance
    python -m lakestage trial_balance /data/finance --output s3a://reports/trial_balance --format parquet

Every job of ``lakestage.plans`` with a ``run_<name>(spark, tables_root)`` form is available by
``<name>``. Without ``--output`` the first rows are shown; with it the whole result is written.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job with a ``run_<name>(spark, tables_root)`` form, by name."""
    from lakestage.plans import lake, ledger, receivables, reconciliation, staging, statements

    found = {}
    for module in (ledger, receivables, statements, reconciliation, staging, lake):
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job, show or write its result."""
    parser = argparse.ArgumentParser(prog="lakestage", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_root", nargs="?", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(available))
        return 0
    if args.job not in available or not args.tables_root:
        parser.error(f"unknown job {args.job!r} or missing tables_root; try 'list'")
    spark = SparkSession.builder.appName(f"lakestage-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_root)
    if args.output:
        result.write.format(args.format).mode("overwrite").save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
