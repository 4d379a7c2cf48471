"""Purchasing reports: requisitions against purchases, purchases against receipts.

Every report takes ``(spark, source, ...)`` where ``source`` is a folder of
Parquet tables or a :class:`~dukaflow.sources.tables.Tables` object, and an
explicit run date ``d``; none reads the clock. The daily snapshot reports are
written over a half-open range of run days ``[start, end)`` with the run day
as a grouping key, so one day is just a one-day range and a backfill of
months is still a single plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import check_range, midnight, to_day, ts_in_days
from dukaflow.functions.measures import base_qty, dbl, purchase_status, receipt_status, rounded
from dukaflow.operators import lookups
from dukaflow.operators.enrich import with_partner
from dukaflow.operators.stock import LOCATION_STOCK, counted_moves
from dukaflow.sources.tables import Tables, as_tables

DEFAULT_DAY = dt.date(2018, 3, 16)
OPEN_PURCHASE_STATES = ("draft", "cancel")


def _one_day(d) -> tuple[dt.date, dt.date]:
    d = to_day(d)
    return d, d + dt.timedelta(days=1)


# ---------------------------------------------------------------- requisition vs purchase


def requisition_vs_purchase_range(t: Tables, start, end) -> DataFrame:
    """Requested against purchased quantity per run day, product and unit.

    For each day ``x`` of ``[start, end)``: requisition lines raised on ``x``
    (products and categories must exist), summed per product and requested
    unit without conversion; the base quantity on purchase lines approved and
    created on ``x`` per product; and one of five purchase statuses.
    """
    start, end = check_range(start, end)
    known = lookups.products_with_category(t, "can_stock", how="inner")
    req = (
        t["requisition_line"]
        .filter(ts_in_days(F.col("requisition_date"), start, end))
        .withColumn("date_report", F.to_date("requisition_date"))
        .groupBy("date_report", "product_id", "uom_name")
        .agg(
            F.sum("product_qty").alias("qty"),
            F.sum("qty_to_purchase").alias("qty_2p"),
            F.sum("pending_in").alias("pend_in"),
            F.sum("pending_out").alias("pend_out"),
            F.avg("qty_available").alias("qoh_avg"),
        )
    )
    bought = (
        t["purchase_line"]
        .filter((F.col("state") == "approved") & ts_in_days(F.col("create_date"), start, end))
        .groupBy(F.to_date("create_date").alias("date_report"), "product_id")
        .agg(F.sum(base_qty()).alias("bought"))
    )
    joined = req.join(known, "product_id", "inner").join(bought, ["date_report", "product_id"], "left")
    qoh = F.coalesce(rounded("qoh_avg", 2), F.lit(0))
    ordered = F.coalesce(rounded("qty", 2), F.lit(0))
    return joined.select(
        "product_id",
        "product_code",
        "product_name",
        F.col("category").alias("product_categ_name"),
        "can_stock",
        dbl(qoh).alias("qoh"),
        "uom_name",
        dbl(ordered).alias("qty_ordered"),
        dbl(F.coalesce("pend_out", F.lit(0))).alias("pending_out_qty"),
        dbl(F.coalesce("pend_in", F.lit(0))).alias("pending_in_qty"),
        dbl(F.coalesce("qty_2p", F.lit(0))).alias("qty_2_purchase"),
        dbl(F.coalesce(rounded("bought", 2), F.lit(0))).alias("qty_purchased"),
        purchase_status(F.col("bought"), F.col("qty_2p"), qoh, ordered).alias("state"),
        "date_report",
    )


def requisition_vs_purchase(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Requested against purchased quantity for requisitions raised on ``d``."""
    return requisition_vs_purchase_range(as_tables(spark, source), *_one_day(d))


def backfill_requisition_vs_purchase(
    spark: SparkSession, source, start=dt.date(2018, 3, 1), end=dt.date(2018, 4, 1)
) -> DataFrame:
    """:func:`requisition_vs_purchase` for every day of ``[start, end)``, in one plan."""
    return requisition_vs_purchase_range(as_tables(spark, source), start, end)


def requisition_vs_purchase_sheet(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """The mailed sheet: the report without ``product_id``, date before state, by code."""
    rep = requisition_vs_purchase(spark, source, d)
    cols = [c for c in rep.columns if c not in ("product_id", "state", "date_report")]
    in_order = rep.orderBy(F.asc_nulls_last("product_code"), "product_id", "uom_name")
    return in_order.select(*cols, "date_report", "state")


# ---------------------------------------------------------------- purchase vs inbound


def purchase_vs_inbound_range(t: Tables, start, end, locations=LOCATION_STOCK) -> DataFrame:
    """Purchased against received base quantity per run day, supplier, order and product.

    Received is per product only: distinct ``done`` moves into ``locations`` on
    any purchase order planned for the day. The same total therefore repeats
    on every order row of that product. Moves are first narrowed to those of
    the planned orders, so the de-duplicating shuffle carries only them.
    """
    start, end = check_range(start, end)
    lines = t["purchase_line"]
    bought = (
        lines.filter((F.col("state") == "approved") & ts_in_days(F.col("create_date"), start, end))
        .groupBy(
            F.to_date("create_date").alias("date_report"),
            "supplier_id",
            F.col("order_id").alias("po_id"),
            F.col("order_name").alias("po_name"),
            "product_id",
        )
        .agg(F.sum(base_qty()).alias("bought"))
    )
    planned = (
        lines.filter(ts_in_days(F.col("date_planned"), start, end))
        .select(F.col("order_id").alias("purchase_order_id"), F.to_date("date_planned").alias("date_report"))
        .distinct()
    )
    planned_moves = t["stock_move"].join(planned.select("purchase_order_id").distinct(), "purchase_order_id", "left_semi")
    receipts = (
        counted_moves(planned_moves, locations, "purchase_order_id")
        .filter(F.col("is_in"))
        .join(planned, "purchase_order_id", "inner")
        .groupBy("date_report", "product_id")
        .agg(F.sum("inflow").alias("received"))
    )
    rows = (
        bought.join(lookups.products(t), "product_id", "inner")
        .join(lookups.partners(t, "supplier", "name"), "supplier_id", "inner")
        .join(receipts, ["date_report", "product_id"], "left")
    )
    return rows.select(
        "supplier_id",
        "supplier_name",
        "po_id",
        "po_name",
        "product_id",
        "product_code",
        "product_name",
        dbl(F.coalesce(rounded("bought", 2), F.lit(0))).alias("qty_purchased"),
        dbl(F.coalesce(rounded("received", 2), F.lit(0))).alias("qty_received"),
        receipt_status(F.col("received"), F.col("bought")).alias("state"),
        "date_report",
    )


def purchase_vs_inbound(spark: SparkSession, source, d=DEFAULT_DAY, locations=LOCATION_STOCK) -> DataFrame:
    """Purchased against received quantity for purchase lines approved on ``d``."""
    return purchase_vs_inbound_range(as_tables(spark, source), *_one_day(d), locations=locations)


def purchase_vs_inbound_sheet(spark: SparkSession, source, d=DEFAULT_DAY, locations=LOCATION_STOCK) -> DataFrame:
    """The mailed sheet: the report without its three ids, date before state."""
    rep = purchase_vs_inbound(spark, source, d, locations)
    return rep.select(
        "supplier_name", "po_name", "product_code", "product_name",
        "qty_purchased", "qty_received", "date_report", "state",
    )


# ---------------------------------------------------------------- purchase order listings


def _po_listing(t: Tables) -> DataFrame:
    lines = t["purchase_line"].filter(~F.col("state").isin(*OPEN_PURCHASE_STATES))
    return (
        lines.join(lookups.products(t), "product_id", "left")
        .join(lookups.partners(t, "supplier", "name"), "supplier_id", "left")
    )


def confirmed_purchase_orders(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Live purchase order lines ordered after the start of ``d``, with no upper bound."""
    t = as_tables(spark, source)
    rows = _po_listing(t).filter(F.col("date_order") > midnight(d))
    return rows.select(
        "warehouse",
        F.col("supplier_name").alias("supplier"),
        F.col("order_name").alias("order_number"),
        F.col("date_order").alias("order_date"),
        F.col("date_planned").alias("delivery_date"),
        F.col("product_code").alias("item_number"),
        F.col("product_name").alias("item_name"),
        dbl("product_qty").alias("qty_ordered"),
        F.col("id").alias("line_id"),
    )


def received_purchase_orders(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Purchase order lines dated ``d`` with each completed receipt move against them."""
    t = as_tables(spark, source)
    day, nxt = _one_day(d)
    on_day = ts_in_days(F.col("date_order"), day, nxt)
    lines = _po_listing(t).filter(on_day)
    moves = (
        t["stock_move"]
        .filter(F.col("state") == "done")
        .select(F.col("id").alias("move_id"), F.col("purchase_line_id").alias("id"), F.col("product_qty").alias("qty_received"))
        .join(t["purchase_line"].filter(on_day).select("id"), "id", "left_semi")
        .dropDuplicates(["move_id"])
    )
    rows = lines.join(moves, "id", "inner")
    return rows.select(
        "warehouse",
        F.col("supplier_name").alias("supplier"),
        F.col("order_name").alias("order_number"),
        F.col("date_order").alias("order_date"),
        F.col("date_planned").alias("delivery_date"),
        F.col("product_code").alias("item_number"),
        F.col("product_name").alias("item_name"),
        dbl("product_qty").alias("qty_ordered"),
        dbl("qty_received").alias("qty_received"),
        "move_id",
    )


def requisition_lines(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Requisition lines created since the start of ``d``, by product id."""
    t = as_tables(spark, source)
    rows = (
        t["requisition_line"]
        .filter(F.col("create_date") >= midnight(d))
        .join(lookups.products(t), "product_id", "inner")
    )
    return rows.orderBy(F.asc_nulls_last("product_id"), "id").select(
        F.col("id").alias("line_id"),
        F.col("product_name").alias("product"),
        dbl("product_qty").alias("qty_ordered"),
        dbl("qty_available").alias("qty_on_hand"),
        dbl("pending_out").alias("pending_orders"),
        dbl("qty_to_purchase").alias("to_purchase"),
        "category",
    )


def base_unit_purchase_lines(spark: SparkSession, source) -> DataFrame:
    """Every purchase line restated in the product's base unit."""
    t = as_tables(spark, source)
    return t["purchase_line"].select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        "uom_name",
        "uom_factor",
        "product_qty",
        dbl(base_qty()).alias("base_qty"),
    )


# ---------------------------------------------------------------- supplier lead times


def supplier_lead_times(spark: SparkSession, source) -> DataFrame:
    """Days from purchase line to complete receipt per supplier and product, to plan reorder dates.

    A line received in parts counts once, on the last day that one of its
    moves was done. ``p90_days`` is the shortest time within which nine of ten
    received lines were complete.
    """
    t = as_tables(spark, source)
    receipts = (
        t["stock_move"]
        .filter("state = 'done' AND purchase_line_id IS NOT NULL")
        .groupBy(F.col("purchase_line_id").alias("id"))
        .agg(F.to_date(F.max("write_date")).alias("last_day"))
        .withColumn("received", F.lit(1))
    )
    times = (
        t["purchase_line"]
        .filter(~F.col("state").isin(*OPEN_PURCHASE_STATES))
        .join(receipts, "id", "left")
        .withColumn("days", F.datediff("last_day", F.to_date("create_date")))
        .groupBy("supplier_id", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("received").alias("received_lines"),
            F.avg("days").alias("avg_days"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"),
        )
    )
    named = with_partner(times, t, "supplier_id", "supplier", ["name"])
    return named.join(lookups.products(t), "product_id", "left").select(
        "supplier_id",
        F.col("supplier_name").alias("supplier"),
        "product_id",
        "product_code",
        "lines",
        "received_lines",
        "avg_days",
        "p90_days",
    )
