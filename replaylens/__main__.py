"""Command line: run a report or a load over a folder of decoded replays.

    python -m replaylens list
    python -m replaylens query player_match_stats /data/decoded /out/player_match_stats
    python -m replaylens run-batch /data/decoded /warehouse/replays
    python -m replaylens incremental /data/decoded /warehouse/replays
    python -m replaylens reprocess /data/decoded /warehouse/replays cup-7/final.dem [...]

Reports are written as Parquet (overwriting the output folder); loads write
to the store folder and print the number of stored matches.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from replaylens.plans import jobs


def report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m replaylens")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the report jobs")
    q = sub.add_parser("query", help="run one job and write its rows as Parquet")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("out")
    for command in ("run-batch", "incremental"):
        c = sub.add_parser(command)
        c.add_argument("--winner-method", choices=("positions", "roster"), default="positions")
        c.add_argument("folder")
        c.add_argument("store")
    r = sub.add_parser("reprocess")
    r.add_argument("--winner-method", choices=("positions", "roster"), default="positions")
    r.add_argument("folder")
    r.add_argument("store")
    r.add_argument("keys", nargs="+")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in report_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0

    from replaylens.plans import store
    from replaylens.plans.batch import ReplayBatch
    from replaylens.session import get_session

    spark = get_session(args.master)
    if args.command == "query":
        if args.name not in report_names():
            print(f"unknown job {args.name!r}; see 'list'", file=sys.stderr)
            return 2
        getattr(jobs, args.name)(spark, args.folder).write.mode("overwrite").parquet(args.out)
        return 0
    batch = ReplayBatch(spark, args.folder)
    if args.command == "run-batch":
        stored = store.run_batch(batch, args.store, args.winner_method)
    elif args.command == "incremental":
        stored = store.incremental_load(batch, args.store, args.winner_method)
    else:
        stored = store.reprocess_replays(batch, args.store, args.keys, args.winner_method)
    print(f"{stored.count()} matches stored in {args.store}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
