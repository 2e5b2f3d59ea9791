"""Run one job over a folder of loaded tables from the command line.

    python -m exportlens order_total_report /data/loaded
    python -m exportlens orphan_orders /data/loaded --out /shared/reports/orphans
    python -m exportlens --list

Without ``--out`` the result is printed; with it, the result is written as
Parquet. Cluster settings come from ``spark-submit`` / ``--conf`` as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from exportlens import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m exportlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the loaded tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from exportlens.session import build_session

    spark = build_session(master=None, shuffle_partitions=None)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
