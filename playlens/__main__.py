"""Run one job from the command line.

    python -m playlens JOB TABLES [--out PATH] [--mode error|overwrite] [--master URL]

Without ``--out`` the first rows are printed; with it the result is published as a
Parquet table (atomically, failing on an existing path unless ``--mode overwrite``).
``python -m playlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from playlens.plans import jobs

    parser = argparse.ArgumentParser(prog="playlens", description="Run a playlens job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="publish the result here as Parquet")
    parser.add_argument("--mode", default="error", choices=["error", "overwrite", "ignore"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from playlens.session import build_session
    from playlens.sources.sinks import publish

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.out:
        publish(spark, result, args.out, mode=args.mode)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
