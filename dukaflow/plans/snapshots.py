"""The seven daily snapshot loads, the one-day run and the range backfill.

Each load appends one report to its snapshot table through
:func:`~dukaflow.sources.snapshots.insert_if_absent`. The reports are written
over a range of run days, so a backfill of any length is one plan per table
rather than a loop of daily jobs; a single day is a one-day range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import check_range, in_days
from dukaflow.plans import inventory, logistics, purchasing, sales
from dukaflow.plans.purchasing import DEFAULT_DAY, _one_day
from dukaflow.session import new_run_dir
from dukaflow.sources.snapshots import LoadResult, SnapshotSpec, insert_if_absent, table_path
from dukaflow.sources.tables import Tables, as_tables

CONFIRMED_SALE_ORDER = SnapshotSpec(
    "confirmed_sale_order",
    ("sol_id",),
    "so_id bigint, so_name string, date_order date, date_delivery date, product_id bigint, "
    "product_code string, product_name string, qty_ordered double, agent_id bigint, agent_name string, "
    "customer_id bigint, customer_name string, route_id bigint, route_name string, sol_id bigint, "
    "sol_value double, so_state string, date_report date",
)
REQUISITION_VS_PURCHASE = SnapshotSpec(
    "requisition_vs_purchase",
    ("product_id", "date_report"),
    "product_id bigint, product_code string, product_name string, product_categ_name string, "
    "can_stock boolean, qoh double, uom_name string, qty_ordered double, pending_out_qty double, "
    "pending_in_qty double, qty_2_purchase double, qty_purchased double, state string, date_report date",
)
PURCHASE_PLANNED_INBOUND = SnapshotSpec(
    "purchase_planned_inbound",
    ("supplier_id", "product_id", "date_report"),
    "supplier_id bigint, supplier_name string, po_id bigint, po_name string, product_id bigint, "
    "product_code string, product_name string, qty_purchased double, qty_received double, state string, "
    "date_report date",
)
AVAILABLE_QTY_OUTBOUND = SnapshotSpec(
    "available_qty_outbound",
    ("product_id", "date_report"),
    "product_id bigint, product_code string, product_name string, qoh double, qty_inbound double, "
    "qty_available double, qty_outbound double, date_delivery date, date_report date",
)
DELIVERY_MANIFEST = SnapshotSpec(
    "delivery_manifest",
    ("so_id", "product_id", "date_report"),
    "so_id bigint, so_name string, so_state string, date_order date, date_confirm date, date_delivery date, "
    "agent_id bigint, agent_name string, route_id bigint, route_name string, invoice_id bigint, "
    "invoice_number string, receipt_ref string, invoice_state string, product_id bigint, product_code string, "
    "product_name string, qty_invoice double, date_report date, date_invoice date",
)
DELIVERY_RETURNS = SnapshotSpec(
    "delivery_returns",
    ("so_id", "product_id", "date_report"),
    "so_id bigint, so_name string, agent_id bigint, agent_name string, return_no string, product_id bigint, "
    "product_code string, product_name string, product_returned_quantity double, "
    "product_return_value double, claim_origine string, date_create timestamp_ntz, date_report date",
)
HISTORICAL_QOH = SnapshotSpec(
    "historical_qoh",
    ("product_id", "date_report"),
    "product_id bigint, product_code string, product_name string, qty_on_hand double, qty_ordered double, "
    "avg_4_wk_sale double, date_report date",
)

# Each snapshot table with the report (over a range of run days) that feeds it.
LOADS: list[tuple[SnapshotSpec, Callable[[Tables, dt.date, dt.date], DataFrame]]] = [
    (CONFIRMED_SALE_ORDER, sales.confirmed_order_lines_range),
    (REQUISITION_VS_PURCHASE, purchasing.requisition_vs_purchase_range),
    (PURCHASE_PLANNED_INBOUND, purchasing.purchase_vs_inbound_range),
    (AVAILABLE_QTY_OUTBOUND, inventory.available_vs_outbound_range),
    (DELIVERY_MANIFEST, logistics.delivery_manifest_range),
    (DELIVERY_RETURNS, logistics.delivery_returns_range),
    (HISTORICAL_QOH, inventory.historical_qoh_range),
]
SPECS = {spec.name: spec for spec, _ in LOADS}


def load_snapshot(spark: SparkSession, source, root: str, table: str, start, end) -> LoadResult:
    """Append one snapshot table's report for every run day of ``[start, end)``."""
    start, end = check_range(start, end)
    t = as_tables(spark, source)
    spec, report = next((s, r) for s, r in LOADS if s.name == table)
    same_days = None
    if spec.partition in spec.keys:
        same_days = in_days(F.col(spec.partition), start, end)
    return insert_if_absent(spark, report(t, start, end), table_path(root, spec), spec, stored_filter=same_days)


def load_all(spark: SparkSession, source, root: str, start, end, parallel: int = len(LOADS)) -> list[LoadResult]:
    """All seven loads over ``[start, end)``; one plan per table.

    The tables are independent, so up to ``parallel`` loads are submitted
    at once from separate threads and share the cluster; each load's own
    steps stay in order.
    """
    start, end = check_range(start, end)
    t = as_tables(spark, source)
    names = [spec.name for spec, _ in LOADS]
    if parallel <= 1:
        return [load_snapshot(spark, t, root, name, start, end) for name in names]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(lambda name: load_snapshot(spark, t, root, name, start, end), names))


def _one_table_loader(table: str):
    def load(spark: SparkSession, source, root: str, d=DEFAULT_DAY) -> LoadResult:
        return load_snapshot(spark, source, root, table, *_one_day(d))

    load.__name__ = f"load_{table}"
    load.__doc__ = f"Append the day's rows to the ``{table}`` snapshot under ``root``."
    return load


load_confirmed_order_lines = _one_table_loader(CONFIRMED_SALE_ORDER.name)
load_requisition_vs_purchase = _one_table_loader(REQUISITION_VS_PURCHASE.name)
load_purchase_vs_inbound = _one_table_loader(PURCHASE_PLANNED_INBOUND.name)
load_available_vs_outbound = _one_table_loader(AVAILABLE_QTY_OUTBOUND.name)
load_delivery_manifest = _one_table_loader(DELIVERY_MANIFEST.name)
load_delivery_returns = _one_table_loader(DELIVERY_RETURNS.name)
load_historical_qoh = _one_table_loader(HISTORICAL_QOH.name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def daily_snapshot_run(spark: SparkSession, source, d=DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """Run the seven loads for ``d``; rows stored and skipped per target table.

    Without ``root`` the tables go to a fresh folder under the cluster's
    shared checkpoint folder, so the run starts from empty tables.
    """
    root = root or new_run_dir(spark, "snapshots")
    results = load_all(spark, source, root, *_one_day(d))
    return _union([r.totals() for r in results]).select(
        "table_name", F.col("inserted").cast("bigint"), F.col("duplicates").cast("bigint")
    )


def backfill_all_snapshots(
    spark: SparkSession, source, start=dt.date(2018, 3, 1), end=dt.date(2018, 4, 1), root: str | None = None
) -> DataFrame:
    """Run the seven loads for every day of ``[start, end)``; stored and skipped rows per table and day."""
    start, end = check_range(start, end)
    root = root or new_run_dir(spark, "snapshots")
    results = load_all(spark, source, root, start, end)
    return _union([r.per_day() for r in results]).select(
        "table_name", "date_report", F.col("inserted").cast("bigint"), F.col("duplicates").cast("bigint")
    )
