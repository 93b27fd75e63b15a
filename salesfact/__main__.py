"""Run one job over a folder of tables and write its result.

    python -m salesfact JOB TABLES_DIR OUTPUT [--format parquet|csv] [--master URL]

    python -m salesfact refresh TABLES_DIR HISTORY [--start DATE] [--end DATE]

    python -m salesfact refresh-from-database JDBC_URL HISTORY [--start DATE] [--end DATE]

``refresh`` adds the sales of a period, by default from 2023-01-01 to today, to the
history stored at ``HISTORY`` and keeps a log beside it; it can be repeated at any time.
``refresh-from-database`` reads the tables from the ERP database instead of a folder.
``JOB`` is a function name of ``salesfact.jobs`` (``python -m salesfact --list``
prints them).  Jobs that store intermediate tables use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from salesfact import jobs
from salesfact.operators.filters import validate_period
from salesfact.plans.extract import sales_extract
from salesfact.plans.refresh import refresh_from_database, refresh_history
from salesfact.session import build_session
from salesfact.sources.tables import ErpTables


def available_jobs() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesfact")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--start", type=dt.date.fromisoformat, default=dt.date(2023, 1, 1))
    parser.add_argument("--end", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in available_jobs():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job == "refresh" and args.output:
        validate_period(args.start, args.end)
        spark = build_session(args.master)
        batch = sales_extract(ErpTables.load(spark, args.tables_dir), args.start, args.end,
                              ordered=False)
        added = refresh_history(spark, batch, args.output, f"{args.output.rstrip('/')}_log")
        print(f"{added} rows added")
        return 0
    if args.job == "refresh-from-database" and args.output:
        validate_period(args.start, args.end)
        added = refresh_from_database(build_session(args.master), args.tables_dir, args.output, args.start,
                                      args.end, f"{args.output.rstrip('/')}_log")
        print(f"{added} rows added")
        return 0
    if args.job not in available_jobs() or not args.tables_dir or not args.output:
        parser.error("give a known JOB, a TABLES_DIR and an OUTPUT folder")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
