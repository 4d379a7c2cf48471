"""Sales reports: confirmed lines, daily order sheets, large orders, repeat and new buyers.

The agent on an order is its ``partner_id``; the customer is ``customer_id``.
Dates are explicit: ``prev(d)`` is the previous working day (Sunday skipped
back to Saturday) and reports that the business runs on calendar days say so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import (
    check_range,
    confirmation_day,
    day_name,
    in_days,
    next_working_day,
    previous_working_day,
    py_previous_working_day,
    to_day,
    ts_in_days,
)
from dukaflow.functions.measures import dbl
from dukaflow.operators.enrich import enriched_lines, line_value, order_lines, orders_of, with_partner, with_product
from dukaflow.operators.frequency import keys_by_frequency
from dukaflow.operators.sections import stacked_sections
from dukaflow.plans.purchasing import DEFAULT_DAY, _one_day
from dukaflow.session import new_run_dir
from dukaflow.sources.order_days import order_days, refresh_order_days
from dukaflow.sources.schemas import DEC
from dukaflow.sources.tables import Tables, as_tables

CONFIRMED_STATES = ("sale", "done")
UNPLACED_STATES = ("draft", "cancel")
# Top categories of the farm-input and construction sheet, as named in the category tree.
FARM_AND_CONSTRUCTION = ("Farm Inputs & Equipment", "Construction Materials and Equipment")
HIGH_VALUE_ORDERS = "High value orders"
HIGH_VALUE_PRODUCTS = "High value products"


# ---------------------------------------------------------------- confirmed order lines


def confirmed_order_lines_from(
    orders: DataFrame, t: Tables, lines: DataFrame | None = None
) -> DataFrame:
    """Confirmed-order-line rows for the given orders (``sale_order`` rows).

    Lines, product, agent (with a route) and customer must all exist;
    ``date_report`` is the order's ``date_order``. ``lines`` defaults to the
    ``sale_order_line`` table (a stream passes those that wait).
    """
    lines = t["sale_order_line"] if lines is None else lines
    orders = orders.filter(F.col("state").isin(*CONFIRMED_STATES)).select(
        F.col("id").alias("so_id"),
        F.col("name").alias("so_name"),
        "date_order",
        "date_delivery",
        F.col("state").alias("so_state"),
        "partner_id",
        "customer_id",
    )
    ln = lines.select(
        F.col("id").alias("sol_id"),
        F.col("order_id").alias("so_id"),
        "product_id",
        "product_uom_qty",
        "price_unit",
    )
    rows = ln.join(orders, "so_id", "inner")
    rows = with_product(rows, t, how="inner")
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "route_id", "route_name"], how="inner")
    rows = rows.filter(F.col("agent_route_id").isNotNull())
    rows = with_partner(rows, t, "customer_id", "customer", ["name"], how="inner")
    return rows.select(
        "so_id",
        "so_name",
        "date_order",
        "date_delivery",
        "product_id",
        "product_code",
        "product_name",
        dbl("product_uom_qty").alias("qty_ordered"),
        F.col("partner_id").alias("agent_id"),
        "agent_name",
        "customer_id",
        "customer_name",
        F.col("agent_route_id").alias("route_id"),
        F.col("agent_route_name").alias("route_name"),
        "sol_id",
        dbl(line_value()).alias("sol_value"),
        "so_state",
        F.col("date_order").alias("date_report"),
    )


def confirmed_order_lines_range(t: Tables, start, end) -> DataFrame:
    """Lines of orders dated on each day of ``[start, end)`` in state sale or done."""
    start, end = check_range(start, end)
    orders = t["sale_order"].filter(in_days(F.col("date_order"), start, end))
    return confirmed_order_lines_from(orders, t)


def confirmed_order_lines(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Lines of orders dated ``d`` in state sale or done, with agent, customer, route and value."""
    return confirmed_order_lines_range(as_tables(spark, source), *_one_day(d))


# ---------------------------------------------------------------- layaway orders


def layaway_orders(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Layaway orders in state sale confirmed on ``d``, with the total prepaid so far."""
    t = as_tables(spark, source)
    day, nxt = _one_day(d)
    orders = orders_of(
        t,
        F.col("islayaway").eqNullSafe(True)
        & (F.col("state") == "sale")
        & ts_in_days(F.col("confirmation_date"), day, nxt),
        "name", "partner_id", "customer_id", "associate_id", "date_order",
        "confirmation_date", "date_delivery", "amount_total", "payments",
    )
    with_lines = orders.join(t["sale_order_line"].select("order_id"), "order_id", "left_semi")
    rows = with_partner(with_lines, t, "partner_id", "agent", ["name"], how="inner")
    rows = with_partner(rows, t, "customer_id", "customer", ["name"], how="inner")
    rows = with_partner(rows, t, "associate_id", "assoc", ["name"])
    paid = F.aggregate(
        F.coalesce(F.col("payments"), F.array().cast(f"array<{DEC}>")),
        F.lit(0).cast("decimal(38,4)"),
        lambda acc, x: (acc + F.coalesce(x, F.lit(0))).cast("decimal(38,4)"),
    )
    return rows.select(
        "order_id",
        F.col("name").alias("reference"),
        F.col("partner_id").alias("agent_id"),
        F.col("agent_name").alias("agent"),
        "customer_id",
        F.col("customer_name").alias("customer"),
        F.col("assoc_name").alias("sales_person"),
        F.col("date_order").alias("ordered"),
        F.col("confirmation_date").alias("confirmed"),
        F.col("date_delivery").alias("delivery_date"),
        dbl("amount_total").alias("order_total"),
        dbl(paid).alias("prepayments"),
    )


# ---------------------------------------------------------------- open demand


def pending_orders(spark: SparkSession, source, cutoff=DEFAULT_DAY) -> DataFrame:
    """Open demand per product from orders in progress due strictly after ``cutoff``."""
    t = as_tables(spark, source)
    orders = orders_of(t, (F.col("state") == "progress") & (F.col("date_delivery") > F.lit(to_day(cutoff))))
    per_product = order_lines(orders, t).groupBy("product_id").agg(F.sum("product_uom_qty").alias("qty"))
    rows = with_product(per_product, t, categories=True)
    return rows.groupBy(
        F.col("product_code").alias("code"),
        "product_name",
        F.col("parent_category").alias("category"),
        F.col("category").alias("sub_category"),
    ).agg(dbl(F.sum("qty")).alias("qty_pending"))


# ---------------------------------------------------------------- previous day's orders


def _placed_orders(t: Tables, day) -> DataFrame:
    return orders_of(
        t,
        (F.col("date_order") == F.lit(day)) & ~F.col("state").isin(*UNPLACED_STATES),
        "name", "date_order", "date_delivery", "partner_id", "customer_id",
    )


def daily_orders(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Order lines placed on the previous working day, ordered by agent."""
    t = as_tables(spark, source)
    orders = _placed_orders(t, py_previous_working_day(to_day(d)))
    rows = with_product(order_lines(orders, t, how="left"), t)
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "route_id"])
    rows = with_partner(rows, t, "customer_id", "customer", ["name"])
    return rows.orderBy(F.asc_nulls_last("agent_name"), "order_id", "line_id").select(
        F.col("name").alias("order_number"),
        F.col("date_order").alias("order_date"),
        F.col("date_delivery").alias("delivery_date"),
        F.col("product_code").alias("item_number"),
        F.col("product_name").alias("item_name"),
        dbl("product_uom_qty").alias("qty_ordered"),
        F.col("agent_name").alias("agent"),
        F.col("customer_name").alias("customer"),
        F.col("agent_route_id").alias("route_id"),
        dbl(line_value()).alias("sale_value"),
        "line_id",
    )


def category_orders(spark: SparkSession, source, d=DEFAULT_DAY, parents=FARM_AND_CONSTRUCTION) -> DataFrame:
    """Previous working day's order lines whose category sits under one of ``parents``."""
    t = as_tables(spark, source)
    orders = _placed_orders(t, py_previous_working_day(to_day(d)))
    rows = with_product(order_lines(orders, t, how="left"), t, categories=True)
    rows = rows.filter(F.col("parent_category").isin(*parents))
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "phone", "route_id", "route_name"])
    rows = with_partner(rows, t, "customer_id", "customer", ["name"])
    return rows.orderBy(F.asc_nulls_last("agent_name"), "order_id", "line_id").select(
        F.col("date_order").alias("order_date"),
        F.col("date_delivery").alias("delivery_date"),
        F.col("agent_name").alias("agent"),
        F.col("agent_phone").alias("phone"),
        F.col("customer_name").alias("customer"),
        F.col("name").alias("order_number"),
        "product_code",
        F.col("product_name").alias("item_name"),
        dbl("product_uom_qty").alias("qty_ordered"),
        dbl("price_unit").alias("unit_price"),
        dbl(line_value()).alias("sale_value"),
        F.col("agent_route_id").alias("route_id"),
        F.col("agent_route_name").alias("route_name"),
        "line_id",
    )


# ---------------------------------------------------------------- high value


def _high_value_rows(t: Tables, orders: DataFrame, min_price=None) -> DataFrame:
    rows = with_product(order_lines(orders, t), t, "list_price")
    if min_price is not None:
        rows = rows.filter(F.col("list_price") > F.lit(min_price))
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "phone", "route_name"])
    rows = with_partner(rows, t, "customer_id", "customer", ["phone"])
    rows = with_partner(rows, t, "associate_id", "assoc", ["name"])
    return rows.select(
        F.col("date_delivery").alias("delivery_date"),
        F.col("name").alias("order_number"),
        "product_code",
        "product_name",
        dbl("list_price").alias("list_price"),
        dbl("product_uom_qty").alias("qty"),
        dbl("amount_total").alias("order_total"),
        F.col("agent_name").alias("agent"),
        "agent_phone",
        "customer_phone",
        F.col("assoc_name").alias("sales_associate"),
        F.col("agent_route_name").alias("route_name"),
        "line_id",
    )


_HV_COLUMNS = ("name", "date_delivery", "partner_id", "customer_id", "associate_id", "amount_total")


def high_value_orders(spark: SparkSession, source, d=DEFAULT_DAY, state: str = "draft", min_total=10000) -> DataFrame:
    """Lines of orders placed on the previous working day in ``state`` with a total above ``min_total``."""
    t = as_tables(spark, source)
    day = py_previous_working_day(to_day(d))
    orders = orders_of(
        t,
        (F.col("date_order") == F.lit(day)) & (F.col("state") == state) & (F.col("amount_total") > F.lit(min_total)),
        *_HV_COLUMNS,
    )
    return _high_value_rows(t, orders)


def high_value_products(spark: SparkSession, source, d=DEFAULT_DAY, state: str = "draft", min_price=6000) -> DataFrame:
    """Lines of orders of the previous calendar day in ``state`` for products listed above ``min_price``."""
    t = as_tables(spark, source)
    day = to_day(d) - dt.timedelta(days=1)
    orders = orders_of(t, (F.col("date_order") == F.lit(day)) & (F.col("state") == state), *_HV_COLUMNS)
    return _high_value_rows(t, orders, min_price=min_price)


def high_value_report(spark: SparkSession, source, d=DEFAULT_DAY, state: str = "draft") -> DataFrame:
    """The high-value workbook for one state: large orders, then expensive products."""
    return stacked_sections(
        [
            (HIGH_VALUE_ORDERS, high_value_orders(spark, source, d, state)),
            (HIGH_VALUE_PRODUCTS, high_value_products(spark, source, d, state)),
        ]
    )


def high_value_workbooks(
    spark: SparkSession, source, d=DEFAULT_DAY, states=("draft", "sale")
) -> dict[str, DataFrame]:
    """The high-value workbook for each state the job runs for: draft, then confirmed orders."""
    return {state: high_value_report(spark, source, d, state) for state in states}


# ---------------------------------------------------------------- repeat and new buyers


def repeat_customers(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Lines of customers with more than one order confirmed on ``d``."""
    t = as_tables(spark, source)
    day, nxt = _one_day(d)
    confirmed = orders_of(
        t,
        ts_in_days(F.col("confirmation_date"), day, nxt),
        "name", "customer_id", "partner_id", "amount_total", "date_order", "date_delivery",
    )
    orders = keys_by_frequency(confirmed, "customer_id", lo=2)
    rows = with_product(order_lines(orders, t), t, "list_price")
    rows = with_partner(rows, t, "customer_id", "customer", ["name", "phone"])
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "phone", "associate_id"])
    rows = with_partner(rows, t, "agent_associate_id", "assoc", ["name"])
    return rows.orderBy(F.asc_nulls_last("customer_id"), "order_id", "line_id").select(
        F.col("customer_name").alias("customer"),
        "customer_phone",
        F.col("agent_name").alias("agent"),
        "agent_phone",
        F.col("assoc_name").alias("associate"),
        F.col("name").alias("order_number"),
        "product_code",
        "product_name",
        dbl("list_price").alias("list_price"),
        dbl("product_uom_qty").alias("qty"),
        dbl("amount_total").alias("order_total"),
        "date_order",
        "date_delivery",
        "line_id",
    )


def new_agent_deliveries(spark: SparkSession, source, d=DEFAULT_DAY, max_orders: int = 3) -> DataFrame:
    """Lines due tomorrow (calendar day) for agents with at most ``max_orders`` orders ever."""
    t = as_tables(spark, source)
    tomorrow = to_day(d) + dt.timedelta(days=1)
    due = orders_of(t, F.col("date_delivery") == F.lit(tomorrow), "name", "partner_id", "date_order", "date_delivery")
    # count only the agents who have an order due, over all their orders
    their_orders = t["sale_order"].select("partner_id").join(due.select("partner_id").distinct(), "partner_id", "left_semi")
    orders = keys_by_frequency(due, "partner_id", counted=their_orders, hi=max_orders)
    rows = order_lines(orders, t)
    rows = with_partner(rows, t, "partner_id", "agent", ["name", "phone", "associate_id", "route_name"])
    rows = with_partner(rows, t, "agent_associate_id", "assoc", ["name"])
    return rows.select(
        "date_order",
        "date_delivery",
        F.col("agent_name").alias("agent"),
        "agent_phone",
        F.col("assoc_name").alias("salesperson"),
        F.col("name").alias("order_number"),
        "line_name",
        dbl("product_uom_qty").alias("qty"),
        dbl("price_unit").alias("unit_price"),
        dbl(line_value()).alias("total"),
        F.col("agent_route_name").alias("route_name"),
        "line_id",
    )


# ---------------------------------------------------------------- shared enrichment and calendar


def enriched_order_lines(spark: SparkSession, source) -> DataFrame:
    """Every order line with product, categories and the agent's route and place."""
    t = as_tables(spark, source)
    orders = t["sale_order"].select(
        F.col("id").alias("order_id"), "state", "date_order", "date_delivery", "partner_id"
    )
    lines = t["sale_order_line"].select(
        F.col("id").alias("line_id"), "order_id", "product_id", "product_uom_qty", "price_unit"
    )
    rows = enriched_lines(lines.join(orders, "order_id", "left"), t)
    return rows.select(
        "line_id",
        "order_id",
        "state",
        "date_order",
        "date_delivery",
        F.col("partner_id").alias("agent_id"),
        "agent_name",
        "product_id",
        "product_code",
        "product_name",
        dbl("list_price").alias("list_price"),
        dbl("weight").alias("weight"),
        "category",
        "parent_category",
        F.col("agent_route_id").alias("route_id"),
        F.col("agent_route_name").alias("route_name"),
        F.col("agent_depot").alias("depot"),
        F.col("agent_location_name").alias("location"),
        F.col("agent_latitude").alias("latitude"),
        F.col("agent_longitude").alias("longitude"),
        dbl("product_uom_qty").alias("qty"),
        dbl(line_value()).alias("value"),
    )


def working_day_calendar(spark: SparkSession, source) -> DataFrame:
    """Calendar helpers for every distinct order day."""
    t = as_tables(spark, source)
    days = t["sale_order"].select(F.col("date_order").alias("day")).filter(F.col("day").isNotNull()).distinct()
    return days.select(
        "day",
        next_working_day(F.col("day")).alias("next_working_day"),
        previous_working_day(F.col("day")).alias("previous_working_day"),
        confirmation_day(F.col("day")).alias("confirmation_day"),
        F.weekday("day").alias("weekday"),
        day_name(F.col("day")).alias("day_name"),
    )


def order_confirmation(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """The orders a nightly confirmation run on ``d`` confirms.

    The run covers the orders of :func:`~dukaflow.functions.calendar.confirmation_day`
    (none on a Saturday, Saturday's on a Sunday): every order of that day still
    in draft moves to state sale, stamped with the run day. The result is the
    change set to apply to the ERP.
    """
    t = as_tables(spark, source)
    run_day = F.lit(to_day(d))
    covered = confirmation_day(run_day)
    orders = t["sale_order"].filter((F.col("date_order") == covered) & (F.col("state") == "draft"))
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("name").alias("order_number"),
        "date_order",
        "partner_id",
        "customer_id",
        dbl("amount_total").alias("amount_total"),
        F.col("state").alias("state_before"),
        F.lit("sale").alias("state_after"),
        run_day.alias("run_day"),
    )


# ---------------------------------------------------------------- agent activity


def agent_activity(spark: SparkSession, source) -> DataFrame:
    """Orders, lines and value per agent and week (from Monday), with the first and last order day."""
    t = as_tables(spark, source)
    lines = t["sale_order_line"].groupBy(F.col("order_id").alias("id")).agg(
        F.count("*").alias("order_lines"), F.sum(F.col("product_uom_qty") * F.col("price_unit")).alias("order_value")
    )
    day = F.to_date("date_order")
    weeks = (
        t["sale_order"]
        .filter(~F.col("state").isin("draft", "cancel", "rejected"))
        .join(lines, "id", "left")
        .groupBy(F.col("partner_id").alias("agent_id"), F.to_date(F.date_trunc("week", day)).alias("week_start"))
        .agg(
            F.count("*").alias("orders"),
            F.coalesce(F.sum("order_lines"), F.lit(0)).alias("lines"),
            F.coalesce(dbl(F.sum("order_value")), F.lit(0.0)).alias("value"),
            F.min(day).alias("first_order_day"),
            F.max(day).alias("last_order_day"),
        )
    )
    return with_partner(weeks, t, "agent_id", "agent", ["name"]).select(
        "agent_id",
        F.col("agent_name").alias("agent"),
        "week_start",
        "orders",
        "lines",
        "value",
        "first_order_day",
        "last_order_day",
    )


# ---------------------------------------------------------------- order lines by day


def order_lines_by_day(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Bring the copy of all order lines laid out by order day up to date, and return what it holds.

    Without ``root`` the copy is built anew in a fresh folder under the cluster's shared checkpoint folder.
    """
    root = root or new_run_dir(spark, "order-days")
    refresh_order_days(as_tables(spark, source), root)
    return order_days(spark, root).select(
        "date_order", F.col("id").alias("line_id"), "order_id", "product_id", "name", "product_uom_qty", "price_unit"
    )
