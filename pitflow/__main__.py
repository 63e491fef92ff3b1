"""Command line: run one named query over a folder of tables.

    python -m pitflow gold_truck_performance /data/fleet --show 20
    python -m pitflow silver_full_refresh /data/fleet --out /warehouse/exports/silver
    python -m pitflow --list
"""

from __future__ import annotations

import argparse
import inspect

from pitflow import jobs
from pitflow.session import build_session


def named_queries() -> dict:
    """Public job functions of ``pitflow.jobs`` taking (spark, data_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if name.endswith(("_frame", "_layers")):
            continue    # building blocks returning layers, not queries
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "data_dir")):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the project tables")
    parser.add_argument("--list", action="store_true", help="list the query names")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if args.query not in queries or not args.data_dir:
        parser.error(f"unknown query {args.query!r} or missing data_dir; see --list")
    spark = build_session(args.master, app=f"pitflow-{args.query}")
    df = queries[args.query](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())


if __name__ == "__main__":
    main()
