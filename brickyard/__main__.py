"""Command line: run the warehouse loads or write one named query's result.

Examples::

    python -m brickyard refresh --source s3://landing/extracts --root s3://warehouse/sales
    python -m brickyard refresh --source ... --root ... --start-from silver
    python -m brickyard increment --source s3://landing/today --root s3://warehouse/sales --batch 2025-06-30
    python -m brickyard reload --root s3://warehouse/sales --table crmSalesDetails
    python -m brickyard query sales_by_category_country --folder /data/raw --out /data/reports/by_country
    python -m brickyard list
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from brickyard.queries import analytics, checks, gold, reports, silver

QUERY_MODULES = [silver, gold, checks, reports, analytics]


def named_queries() -> dict:
    """Every public query function of ``(spark, folder)`` by name."""
    found = {}
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brickyard", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="load bronze, silver and gold from CSV extracts")
    refresh.add_argument("--source", required=True, help="folder holding one <table>.csv per extract")
    refresh.add_argument("--root", required=True, help="warehouse root folder on shared storage")
    refresh.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    refresh.add_argument("--start-from", choices=["bronze", "silver", "gold"], default="bronze")

    increment = sub.add_parser("increment", help="add a batch of new extract rows to the loaded warehouse")
    increment.add_argument("--source", required=True, help="folder holding one <table>.csv of new rows per extract")
    increment.add_argument("--root", required=True)
    increment.add_argument("--batch", required=True, help="name of the batch; a finished one is not loaded twice")
    increment.add_argument("--as-of", type=dt.date.fromisoformat, default=None)

    reload = sub.add_parser("reload", help="rebuild one silver table from its bronze table")
    reload.add_argument("--root", required=True)
    reload.add_argument("--table", required=True)
    reload.add_argument("--as-of", type=dt.date.fromisoformat, default=None)

    query = sub.add_parser("query", help="write one named query's result as Parquet")
    query.add_argument("name")
    query.add_argument("--folder", required=True, help="folder holding one <table>.parquet per raw extract")
    query.add_argument("--out", required=True)

    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return 0

    from brickyard.plans import loads
    from brickyard.session import build_session

    spark = build_session(master=None, shuffle_partitions=None)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if args.command == "refresh":
        results = loads.refresh_warehouse(spark, args.source, args.root, args.as_of or now.date(), now, args.start_from)
    elif args.command == "increment":
        results = loads.refresh_increment(spark, args.source, args.root, args.batch, args.as_of or now.date(), now)
    elif args.command == "reload":
        results = loads.reload_silver_table(spark, args.root, args.table, args.as_of or now.date(), now)
    else:
        queries = named_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; see `list`")
        queries[args.name](spark, args.folder).write.mode("errorifexists").parquet(args.out)
        return 0
    for r in results:
        print(f"{r.layer}\t{r.table}\t{r.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
