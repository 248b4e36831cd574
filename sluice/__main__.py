"""Command line: run one job over a folder of tables.

    python -m sluice JOB DATA_DIR [--out PATH] [--master URL] [--rows N]

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to PATH.  ``python -m sluice --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description="Run a sluice job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default="local[*]", help="Spark master (default local[*])")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    from sluice.plans.catalog import QUERIES
    if args.list:
        print("\n".join(sorted(QUERIES)))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in QUERIES:
        parser.error(f"unknown job {args.job!r}; see --list")

    from sluice.session import build_session
    spark = build_session(args.master, f"sluice-{args.job}")
    result = QUERIES[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
