"""Inventory reports: stock against demand, stock history and replenishment.

Stock figures come from the move ledger (:mod:`dukaflow.operators.stock`) or
from the stock the ERP showed on a requisition line. Daily snapshot reports
run over a range of run days ``[start, end)`` in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import check_range, in_days, next_working_day, ts_in_days
from dukaflow.functions.measures import base_qty, cover_days, dbl, rounded, stock_band
from dukaflow.operators import lookups, stock
from dukaflow.operators.stock import LOCATION_STOCK, LOCATION_STOCK_ALL
from dukaflow.plans.purchasing import DEFAULT_DAY, _one_day
from dukaflow.sources.tables import Tables, as_tables

SECOND_STOCK = (13,)
SALES_WINDOW_DAYS = 30
WORKING_DAYS_PER_WINDOW = 26
OUTBOUND_STATES = ("done", "progress")


# ---------------------------------------------------------------- available vs outbound


def available_vs_outbound_range(
    t: Tables, start, end, locations=LOCATION_STOCK, keep_unknown_products: bool = False
) -> DataFrame:
    """Stock shown on each run day's requisitions plus that day's receipts, against
    demand due on the next working day, per requisitioned product."""
    start, end = check_range(start, end)
    req = (
        t["requisition_line"]
        .filter(ts_in_days(F.col("requisition_date"), start, end))
        .groupBy(F.to_date("requisition_date").alias("date_report"), "product_id")
        .agg(F.avg("qty_available").alias("qoh_avg"))
        .withColumn("date_delivery", next_working_day(F.col("date_report")))
    )
    moves = (
        t["stock_move"]
        .filter(ts_in_days(F.col("scheduled_date"), start, end))
        .join(req.select("product_id").distinct(), "product_id", "left_semi")
    )
    inbound = (
        stock.counted_moves(moves, locations, "scheduled_date")
        .filter(F.col("is_in"))
        .groupBy(F.to_date("scheduled_date").alias("date_report"), "product_id")
        .agg(F.sum("inflow").alias("inbound"))
    )
    due_lo, due_hi = start + dt.timedelta(days=1), end + dt.timedelta(days=2)
    orders = (
        t["sale_order"]
        .filter(F.col("state").isin(*OUTBOUND_STATES) & in_days(F.col("date_delivery"), due_lo, due_hi))
        .select(F.col("id").alias("order_id"), "date_delivery")
    )
    outbound = (
        t["sale_order_line"]
        .join(orders, "order_id", "inner")
        .groupBy("date_delivery", "product_id")
        .agg(F.sum("product_uom_qty").alias("outbound"))
    )
    how = "left" if keep_unknown_products else "inner"
    rows = (
        req.join(lookups.products(t), "product_id", how)
        .join(inbound, ["date_report", "product_id"], "left")
        .join(outbound, ["date_delivery", "product_id"], "left")
    )
    qoh = F.coalesce("qoh_avg", F.lit(0))
    inb = F.coalesce("inbound", F.lit(0))
    return rows.select(
        "product_id",
        "product_code",
        "product_name",
        dbl(rounded(qoh, 2)).alias("qoh"),
        dbl(rounded(inb, 2)).alias("qty_inbound"),
        dbl(rounded(qoh + inb, 2)).alias("qty_available"),
        dbl(rounded(F.coalesce("outbound", F.lit(0)), 2)).alias("qty_outbound"),
        "date_delivery",
        "date_report",
    )


def available_vs_outbound(spark: SparkSession, source, d=DEFAULT_DAY, locations=LOCATION_STOCK) -> DataFrame:
    """Stock shown on ``d``'s requisitions plus ``d``'s receipts against next working day's demand."""
    return available_vs_outbound_range(as_tables(spark, source), *_one_day(d), locations=locations)


def available_vs_outbound_sheet(spark: SparkSession, source, d=DEFAULT_DAY, locations=SECOND_STOCK) -> DataFrame:
    """The mailed sheet for the second stock location; unknown products are kept."""
    rep = available_vs_outbound_range(
        as_tables(spark, source), *_one_day(d), locations=locations, keep_unknown_products=True
    )
    return rep.orderBy(F.asc_nulls_last("product_code"), "product_id").drop("product_id")


# ---------------------------------------------------------------- historical stock on hand


def historical_qoh_range(t: Tables, start, end, locations=LOCATION_STOCK) -> DataFrame:
    """Each requisition line of each run day with the product's trailing 30-day outflow.

    Every run day sees only its own window ``[x - 30, x]``; lines of products
    with no outflow in that window are dropped.
    """
    start, end = check_range(start, end)
    lines = (
        t["requisition_line"]
        .filter(ts_in_days(F.col("requisition_date"), start, end))
        .withColumn("date_report", F.to_date("requisition_date"))
        .join(lookups.products(t), "product_id", "inner")
    )
    outflow = stock.trailing_outflow(
        t["stock_move"], start, end, locations, SALES_WINDOW_DAYS, products=lines.select("product_id")
    )
    rows = lines.join(outflow, ["product_id", "date_report"], "inner")
    return rows.select(
        "product_id",
        "product_code",
        "product_name",
        dbl("qty_available").alias("qty_on_hand"),
        dbl(rounded(base_qty(), 1)).alias("qty_ordered"),
        dbl(rounded(F.col("outflow") / F.lit(WORKING_DAYS_PER_WINDOW), 1)).alias("avg_4_wk_sale"),
        "date_report",
    )


def historical_qoh(spark: SparkSession, source, d=DEFAULT_DAY, locations=LOCATION_STOCK) -> DataFrame:
    """Requisition lines of ``d`` with stock shown, ordered base quantity and daily outflow."""
    return historical_qoh_range(as_tables(spark, source), *_one_day(d), locations=locations)


def backfill_historical_qoh(
    spark: SparkSession, source, start=dt.date(2018, 3, 1), end=dt.date(2018, 4, 1), locations=LOCATION_STOCK
) -> DataFrame:
    """:func:`historical_qoh` for every day of ``[start, end)`` in one plan."""
    return historical_qoh_range(as_tables(spark, source), start, end, locations)


# ---------------------------------------------------------------- ledger operators as reports


def stock_flow(spark: SparkSession, source, locations=LOCATION_STOCK) -> DataFrame:
    """Base quantity into and out of ``locations`` per product and day."""
    flows = stock.stock_flow(as_tables(spark, source)["stock_move"], locations)
    return flows.select("product_id", "day", dbl("inflow").alias("inflow"), dbl("outflow").alias("outflow"))


def stock_on_hand(spark: SparkSession, source, locations=LOCATION_STOCK_ALL) -> DataFrame:
    """All-time stock balance per product over ``locations``."""
    soh = stock.stock_on_hand(as_tables(spark, source)["stock_move"], locations)
    return soh.select("product_id", dbl("qoh").alias("qoh"))


def trailing_daily_outflow(
    spark: SparkSession,
    source,
    d=DEFAULT_DAY,
    locations=LOCATION_STOCK,
    days: int = SALES_WINDOW_DAYS,
    divisor: int = WORKING_DAYS_PER_WINDOW,
) -> DataFrame:
    """Average daily outflow per product over ``[d - days, d]`` on a fixed divisor."""
    day, nxt = _one_day(d)
    out = stock.trailing_outflow(as_tables(spark, source)["stock_move"], day, nxt, locations, days)
    return out.select(
        "product_id",
        dbl("outflow").alias("outflow"),
        dbl(rounded(F.col("outflow") / F.lit(divisor), 1)).alias("rate"),
    )


# ---------------------------------------------------------------- replenishment


def replenishment(spark: SparkSession, source, d=DEFAULT_DAY, locations=LOCATION_STOCK_ALL) -> DataFrame:
    """Per active reorder rule: ledger stock, 30-day sales rate, days of cover and band."""
    t = as_tables(spark, source)
    day, nxt = _one_day(d)
    rules = (
        lookups.products_with_category(t, "reorder_min", "reorder_max", "reorder_active", "can_stock")
        .filter(F.col("reorder_active").eqNullSafe(True) & F.col("can_stock").eqNullSafe(True))
    )
    ruled_moves = t["stock_move"].join(rules.select("product_id").distinct(), "product_id", "left_semi")
    soh = stock.stock_on_hand(ruled_moves, locations)
    sales = (
        t["invoice_line"]
        .filter(
            (F.col("state") != "cancel")
            & F.col("number").startswith("SAJ")
            & in_days(F.col("date_invoice"), day - dt.timedelta(days=SALES_WINDOW_DAYS), nxt)
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    last_po = t["purchase_line"].groupBy("product_id").agg(F.max("date_order").alias("last_ordered"))
    rows = rules.join(soh, "product_id", "left").join(sales, "product_id", "left").join(last_po, "product_id", "left")
    qoh = F.coalesce(F.col("qoh"), F.lit(0))
    return rows.select(
        "product_name",
        F.col("product_code").alias("code"),
        F.col("parent_category").alias("category"),
        F.col("category").alias("sub_category"),
        dbl(qoh).alias("qoh"),
        dbl("reorder_min").alias("min_qty"),
        dbl("reorder_max").alias("max_qty"),
        (dbl("sold") / F.lit(float(WORKING_DAYS_PER_WINDOW))).alias("avg_sales"),
        "last_ordered",
        dbl(cover_days(qoh, F.col("sold"), WORKING_DAYS_PER_WINDOW)).alias("replenish_cover"),
        stock_band(qoh, F.col("reorder_min"), F.col("reorder_max")).alias("comment"),
    ).distinct()
