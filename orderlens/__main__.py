"""Run a named query or job from the command line.

    python -m orderlens QUERY INPUT_FOLDER [--show N] [--output PATH] [--master URL]

QUERY is any function of ``orderlens.queries`` taking (spark, folder), such
as ``kpi_summary`` or ``build_marts``. The result is shown, or written as
Parquet to PATH when ``--output`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import queries
from orderlens.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "base"] and \
                sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query or job name; 'list' shows them all")
    parser.add_argument("folder", nargs="?", help="folder holding the shop's exports")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.query == "list":
        print("\n".join(available()))
        return 0
    if args.query not in available() or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder; try 'list'")
    extra = {}
    if args.master and args.master.startswith("local"):
        # One machine: a few partitions per core instead of the cluster ceiling.
        extra = {"spark.sql.shuffle.partitions": "32",
                 "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true"}
    spark = build_session(args.master, extra=extra)
    result = getattr(queries, args.query)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
