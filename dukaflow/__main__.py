"""Command line: run one report and write it as CSV, or run the daily snapshot loads.

    python -m dukaflow report requisition_vs_purchase_sheet --source /data/erp --out /reports/req --param d=2018-03-16
    python -m dukaflow snapshots --source /data/erp --root /warehouse/snapshots --start 2018-03-01 --end 2018-04-01

Parameters are given as ``name=value``; a value of digits becomes a number
and a comma-separated value a tuple (``locations=12,61``). A single value does
for a parameter that takes several (``locations=12``). ``snapshots`` prints the
totals per table; ``--counts`` names a folder for the counts per day.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import functions as F

from dukaflow.plans import exports, inventory, logistics, pricing, purchasing, sales, snapshots
from dukaflow.session import build_session
from dukaflow.sources.export import write_csv

REPORT_MODULES = (purchasing, inventory, sales, logistics, pricing, exports)


def _value(text: str):
    parts = text.split(",")
    values = [int(p) if p.strip().lstrip("-").isdigit() else p for p in parts]
    return tuple(values) if len(values) > 1 else values[0]


def _parameters(report, given: list[str]) -> dict:
    """The ``name=value`` texts as arguments of ``report``; where its default is a tuple, so is the value."""
    values = {name: _value(text) for name, _, text in (pair.partition("=") for pair in given)}
    defaults = {name: p.default for name, p in inspect.signature(report).parameters.items()}
    return {
        name: (value,) if isinstance(defaults.get(name), tuple) and not isinstance(value, tuple) else value
        for name, value in values.items()
    }


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="dukaflow")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report and write it as CSV with display labels")
    rep.add_argument("name")
    rep.add_argument("--source", required=True, help="folder with one <table>.parquet per source table")
    rep.add_argument("--out", required=True, help="output folder for the CSV part files")
    rep.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    snap = sub.add_parser("snapshots", help="append the seven daily snapshots for [start, end)")
    snap.add_argument("--source", required=True)
    snap.add_argument("--root", required=True, help="folder holding the snapshot tables")
    snap.add_argument("--start", required=True)
    snap.add_argument("--end", required=True)
    snap.add_argument("--counts", help="folder for the stored and skipped rows per table and day, as CSV")
    args = parser.parse_args(argv)

    spark = build_session("dukaflow")
    if args.command == "report":
        report = _report(args.name)
        write_csv(report(spark, args.source, **_parameters(report, args.param)), args.out)
    else:
        counts = snapshots.backfill_all_snapshots(spark, args.source, args.start, args.end, root=args.root)
        if args.counts:
            write_csv(counts, args.counts)
        totals = counts.groupBy("table_name").agg(F.sum("inserted").alias("inserted"), F.sum("duplicates").alias("duplicates"))
        totals.orderBy("table_name").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
