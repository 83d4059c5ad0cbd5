"""Command line: build silver from a delivery folder, keep facts current from arriving files,
or run one job over stored bronze tables.

    python -m feedforge build-silver --root /data/delivery --warehouse /warehouse
    python -m feedforge stream-facts --root /data/incoming --warehouse /warehouse --checkpoint /warehouse/_cp
    python -m feedforge job daily_revenue_by_client --tables /data/bronze --out /reports/daily
    python -m feedforge list-jobs
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedforge import jobs
from feedforge.session import build_session


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedforge", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master URL (default: from the environment)")
    sub = parser.add_subparsers(dest="command", required=True)

    silver = sub.add_parser("build-silver", help="land a delivery folder and replace the silver tables")
    silver.add_argument("--root", required=True)
    silver.add_argument("--warehouse", required=True)

    stream = sub.add_parser("stream-facts", help="land new files and merge their facts, then stop")
    stream.add_argument("--root", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--max-files", type=int, default=None)

    job = sub.add_parser("job", help="run one job over stored bronze tables and write its result")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])

    sub.add_parser("list-jobs", help="print the names of the runnable jobs")
    args = parser.parse_args(argv)

    if args.command == "list-jobs":
        print("\n".join(_job_names()))
        return 0

    spark = build_session(master=args.master)
    if args.command == "build-silver":
        from feedforge.plans import delivery

        delivery.silver_full_run(spark, args.root, args.warehouse).show()
    elif args.command == "stream-facts":
        from feedforge.streaming import ingest

        ingest.streaming_fact_ingest(spark, args.root, args.warehouse, args.checkpoint, args.max_files)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
