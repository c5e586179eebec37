"""Command line: run a job and write its result, for spark-submit or local use.

    python -m campaignlake list
    python -m campaignlake run top_ten_donors --root <raw tables> --output <folder>
    python -m campaignlake ingest individual_contributions --lines <lines table> --warehouse <folder>
    python -m campaignlake ingest individual_contributions --landing <folder of ZIPs> --warehouse <folder>
    python -m campaignlake build-marts --root <raw tables> --warehouse <folder>

``--master`` is only for local runs; under spark-submit the cluster decides.
Work tables go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import build, ingest, jobs
from .session import build_session
from .sources.archives import landed_lines


def job_names() -> list[str]:
    """Jobs taking (spark, root) and returning a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campaignlake")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder of the raw tables (<root>/<table>.parquet)")
    run.add_argument("--output", required=True)
    ing = sub.add_parser("ingest", help="ingest one dataset's archive lines")
    ing.add_argument("dataset")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet table of archive lines")
    source.add_argument("--landing", help="folder of landed <cycle>/<code><yy>.zip archives")
    ing.add_argument("--warehouse", required=True)
    marts = sub.add_parser("build-marts", help="rebuild every mart")
    marts.add_argument("--root", required=True)
    marts.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session(master=args.master)
    if args.command == "run":
        getattr(jobs, args.job)(spark, args.root).write.mode("overwrite").parquet(args.output)
    elif args.command == "ingest":
        if args.lines:
            lines = spark.read.parquet(args.lines)
        else:
            lines = landed_lines(spark, args.landing, args.dataset)
        ingest.ingest_dataset(lines, args.dataset, args.warehouse)
    else:
        build.build_marts(spark, args.root, args.warehouse).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
