"""Pricing reports: loss makers, margins, last invoice prices and price-change trails."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import midnight, py_previous_working_day, to_day, ts_in_days
from dukaflow.functions.measures import base_price, base_qty, dbl, rounded
from dukaflow.operators import audit, lookups
from dukaflow.operators.asof import with_value_in_force
from dukaflow.operators.invoices import (
    BOOKED_STATES,
    CUSTOMER_INVOICE,
    CUSTOMER_REFUND,
    SUPPLIER_INVOICE,
    last_invoice_lines,
    sellable_products,
)
from dukaflow.operators.latest import first_per_key
from dukaflow.plans.purchasing import DEFAULT_DAY
from dukaflow.sources.tables import Tables, as_tables

MARGIN_ORDER_STATES = ("progress", "done")
PRODUCT_TEMPLATE = "Product Template"
PRICELIST_ITEM = "Pricelist item"
LIST_PRICE_FIELD = "list_price"
DEFAULT_PERIOD_DAYS = 2
MISSING = "-"


def _sellable_with_category(t: Tables) -> DataFrame:
    return (
        sellable_products(t)
        .select(
            F.col("id").alias("product_id"),
            F.col("default_code").alias("code"),
            F.col("name").alias("product_name"),
            "categ_id",
            "list_price",
            "standard_price",
        )
        .join(lookups.categories(t).select("categ_id", "category"), "categ_id", "inner")
    )


def loss_makers(spark: SparkSession, source) -> DataFrame:
    """Active saleable products whose latest supplier-invoice unit cost exceeds list price."""
    t = as_tables(spark, source)
    prods = _sellable_with_category(t)
    last = last_invoice_lines(t, (SUPPLIER_INVOICE,), prods.select(F.col("product_id").alias("id")))
    rows = prods.join(last, "product_id", "inner").withColumn("unit_cost", base_price())
    rows = rows.filter(F.col("unit_cost") > F.col("list_price"))
    return rows.select(
        "product_id",
        "code",
        F.coalesce("product_name", F.lit(MISSING)).alias("product_name"),
        "category",
        dbl("list_price").alias("sale_price"),
        dbl("standard_price").alias("cost_price"),
        dbl("price_unit").alias("last_price_total"),
        dbl(rounded("unit_cost", 2)).alias("last_price_unit"),
        F.coalesce("uom_name", F.lit(MISSING)).alias("invoice_uom"),
    )


def last_invoice_prices(spark: SparkSession, source) -> DataFrame:
    """Latest open or paid invoice line per active saleable product and invoice type."""
    t = as_tables(spark, source)
    last = last_invoice_lines(t)
    return last.select(
        "product_id",
        "type",
        F.col("id").alias("line_id"),
        dbl("price_unit").alias("price_unit"),
        dbl(rounded(base_price(), 2)).alias("base_price"),
        "uom_name",
        "date_invoice",
        "create_date",
    )


def potential_margins(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Last purchase and sale price of each product code sold on the previous working day."""
    t = as_tables(spark, source)
    day = py_previous_working_day(to_day(d))
    orders = t["sale_order"].filter(
        F.col("state").isin(*MARGIN_ORDER_STATES)
        & ts_in_days(F.col("confirmation_date"), day, day + dt.timedelta(days=1))
    ).select(F.col("id").alias("order_id"))
    sold = t["sale_order_line"].join(orders, "order_id", "left_semi").select("product_id")
    prods = _sellable_with_category(t).join(sold, "product_id", "left_semi")
    per_code = first_per_key(prods, ["code"], ["product_id"])
    last = last_invoice_lines(t, products=per_code.select(F.col("product_id").alias("id")))
    sides = {"purchase": SUPPLIER_INVOICE, "sale": CUSTOMER_INVOICE}
    line = F.struct("price_unit", rounded(base_price(), 2).alias("base_price"), "date_invoice", "uom_name")
    both = last.groupBy("product_id").agg(*[F.max(F.when(F.col("type") == kind, line)).alias(side) for side, kind in sides.items()])
    rows = per_code.join(both, "product_id", "left")
    out = [
        "product_id",
        "code",
        "product_name",
        "category",
        dbl("list_price").alias("sale_price"),
        dbl("standard_price").alias("cost_price"),
    ]
    for side in sides:
        out += [
            dbl(F.coalesce(f"{side}.price_unit", F.lit(0))).alias(f"{side}_price_total"),
            dbl(F.coalesce(f"{side}.base_price", F.lit(0))).alias(f"{side}_price_unit"),
            F.col(f"{side}.date_invoice").alias(f"{side}_date"),
            F.coalesce(f"{side}.uom_name", F.lit(MISSING)).alias(f"{side}_uom"),
        ]
    return rows.select(*out).orderBy(F.asc_nulls_last("code"))


def realised_margins(spark: SparkSession, source) -> DataFrame:
    """Gross margin per product and month, each sale costed at the supplier price in force on its day.

    Refunds count negatively. All sales of a product on one day have the same
    unit cost, so lines are summed per product and day before they meet the
    prices: a later supplier invoice never changes an earlier month. Without
    any supplier price up to its day a sale costs the product's standard
    price; revenue that can't be costed is shown apart and earns no margin.
    """
    t = as_tables(spark, source)
    lines = t["invoice_line"].filter(F.col("state").isin(*BOOKED_STATES))
    sign = F.when(F.col("type") == CUSTOMER_REFUND, F.lit(-1)).otherwise(F.lit(1))
    sold = F.coalesce(base_qty("quantity"), F.lit(0)) * sign
    revenue = F.col("quantity") * F.col("price_unit") * sign
    sales = (
        lines.filter(F.col("type").isin(CUSTOMER_INVOICE, CUSTOMER_REFUND))
        .groupBy("product_id", F.col("date_invoice").alias("day"))
        .agg(
            F.sum(sold).cast("decimal(26,12)").alias("sold"),
            F.sum(revenue).alias("revenue"),
            F.sum(F.when(base_qty("quantity").isNull(), revenue).otherwise(F.lit(0))).alias("unmeasured"),
        )
    )
    prices = (
        lines.filter((F.col("type") == SUPPLIER_INVOICE) & (F.col("uom_factor") > 0))
        .groupBy("product_id", F.col("date_invoice").alias("day"))
        .agg(F.max(F.struct("id", base_price().cast("decimal(20,10)").alias("price")))["price"].alias("unit_cost"))
    )
    standard = t["product"].select(F.col("id").alias("product_id"), "standard_price")
    costed = with_value_in_force(sales, prices, "product_id", "day", "unit_cost").join(standard, "product_id", "left")
    unit_cost = F.coalesce("unit_cost", "standard_price")
    months = costed.groupBy(F.trunc("day", "month").alias("month"), "product_id").agg(
        rounded(F.sum("sold"), 2).alias("sold_qty"),
        rounded(F.sum("revenue"), 2).alias("revenue"),
        rounded(F.coalesce(F.sum(F.col("sold") * unit_cost), F.lit(0)), 2).alias("cost"),
        rounded(F.sum(F.when(unit_cost.isNull(), F.col("revenue")).otherwise(F.col("unmeasured"))), 2).alias("uncosted_revenue"),
    )
    margin = F.col("revenue") - F.col("uncosted_revenue") - F.col("cost")
    measures = ("sold_qty", "revenue", "cost", "uncosted_revenue")
    return months.select("month", "product_id", *[dbl(c).alias(c) for c in measures], dbl(margin).alias("margin"))


# ---------------------------------------------------------------- change trails


def _since(d, period: int):
    return midnight(to_day(d) - dt.timedelta(days=int(period)))


def price_changes(spark: SparkSession, source, d=DEFAULT_DAY, period: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    """List-price edits of products since the start of ``d - period``, newest first."""
    t = as_tables(spark, source)
    rows = audit.audit_trail(t, _since(d, period), PRODUCT_TEMPLATE, LIST_PRICE_FIELD)
    return rows.orderBy(F.desc_nulls_first("write_date"), F.desc("id")).select(
        F.col("write_date").alias("date_changed"),
        F.col("record_name").alias("product_name"),
        F.col("old_value").alias("old_price"),
        F.col("new_value").alias("new_price"),
        "changed_by",
        F.col("id").alias("change_id"),
    )


def pricelist_changes(spark: SparkSession, source, d=DEFAULT_DAY, period: int = DEFAULT_PERIOD_DAYS) -> DataFrame:
    """Edits to any field of pricelist items since the start of ``d - period``, newest first."""
    t = as_tables(spark, source)
    rows = audit.audit_trail(t, _since(d, period), PRICELIST_ITEM)
    items = t["pricelist_item"].select(F.col("id").alias("res_id"), F.col("pricelist_name").alias("pricelist"))
    rows = rows.join(items, "res_id", "left")
    return rows.orderBy(F.desc_nulls_first("write_date"), F.desc("id")).select(
        F.col("write_date").alias("date_changed"),
        "pricelist",
        F.col("record_name").alias("product"),
        "field",
        "old_value",
        "new_value",
        "changed_by",
        F.col("id").alias("change_id"),
    )


def audit_trail(
    spark: SparkSession,
    source,
    since=dt.datetime(2018, 3, 14),
    model: str | None = None,
    field: str | None = None,
) -> DataFrame:
    """Field-level change history at or after ``since``, optionally for one model and field."""
    t = as_tables(spark, source)
    since = F.lit(str(since)).cast("timestamp_ntz")
    rows = audit.audit_trail(t, since, model, field)
    return rows.select(
        F.col("id").alias("change_id"),
        "log_id",
        "write_date",
        "model",
        "res_id",
        "record_name",
        "field",
        "old_value",
        "new_value",
        "changed_by",
    )
