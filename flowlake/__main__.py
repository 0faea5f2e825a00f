"""Run a flowlake job from the command line.

    python -m flowlake list
    python -m flowlake run port_scans /data/telemetry [--out /data/reports/port_scans] [--master local[8]]
        [--now 2026-04-20T00:00:00]

A job reads the landing tables under the given folder. With ``--out`` its
result is written as Parquet there (the folder must not exist yet); otherwise
the first rows are shown. ``--now`` is the time (UTC unless it says otherwise)
that reports look back from and that new rows are stamped with; by default the
current time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from flowlake.plans import ingest, mapping, reports, runbook, streams
from flowlake.session import build_session

MODULES = (reports, mapping, ingest, runbook, streams)


def jobs() -> dict:
    """Every public plan function whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flowlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--master")
    run.add_argument("--now", type=dt.datetime.fromisoformat)
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see: python -m flowlake list", file=sys.stderr)
        return 2
    spark = build_session(f"flowlake-{args.job}", master=args.master)
    job = available[args.job]
    timed = "now" in inspect.signature(job).parameters
    result = job(spark, args.tables_dir, **({"now": args.now or dt.datetime.now(dt.timezone.utc)} if timed else {}))
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
