"""Small queries that pin the relational building blocks the reports rely on.

Each function shows one building block (a projection, a filter, a join
kind, an aggregate, a sort, a set operation or a scalar function) on the
ERP tables, with the exact semantics the reports depend on: null handling,
null-safe keys, ties, rounding direction and sort order of nulls. Each has a
``<name>.sql`` file beside it stating the same result in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import day_name
from dukaflow.functions.measures import base_qty, dbl, ref_record_id, rounded
from dukaflow.operators.latest import first_per_key, latest_per_key
from dukaflow.sources.sql import run_sql
from dukaflow.sources.tables import as_tables

DAY = dt.date(2018, 3, 16)


# ---------------------------------------------------------------- projections and filters


def project_alias(spark: SparkSession, source) -> DataFrame:
    """Select, rename and add a constant column."""
    p = as_tables(spark, source)["product"]
    return p.select(
        F.col("id").alias("product_id"),
        F.col("default_code").alias("code"),
        F.col("name").alias("product_name"),
        dbl("list_price").alias("list_price"),
        F.lit("product").alias("kind"),
    )


def filter_compare(spark: SparkSession, source) -> DataFrame:
    """Comparisons and a range joined by AND; a null total fails the comparison."""
    o = as_tables(spark, source)["sale_order"]
    cond = (
        (F.col("amount_total") > 10000)
        & (F.col("state") != "cancel")
        & (F.col("date_order") >= F.lit(dt.date(2018, 3, 1)))
        & (F.col("date_order") < F.lit(dt.date(2018, 4, 1)))
    )
    return o.filter(cond).select(F.col("id").alias("order_id"), "name", dbl("amount_total").alias("amount_total"), "state")


def filter_in(spark: SparkSession, source) -> DataFrame:
    """IN and NOT IN lists; a null value passes neither."""
    pl = as_tables(spark, source)["purchase_line"]
    return pl.select(
        F.col("id").alias("line_id"),
        "warehouse",
        F.coalesce(F.col("warehouse").isin("Main Warehouse", "Transit Store"), F.lit(False)).alias("in_list"),
        F.coalesce(~F.col("warehouse").isin("Main Warehouse", "Transit Store"), F.lit(False)).alias("not_in_list"),
    )


def filter_like(spark: SparkSession, source) -> DataFrame:
    """Case-sensitive prefix and substring matches."""
    il = as_tables(spark, source)["invoice_line"]
    return il.filter(F.col("number").startswith("SAJ") | F.col("number").contains("/2017/")).select(
        F.col("id").alias("line_id"), "number", "receipt_ref"
    )


def filter_boolean_null(spark: SparkSession, source) -> DataFrame:
    """IS TRUE, equals FALSE and IS NULL on a nullable flag inside a struct."""
    sol = as_tables(spark, source)["sale_order_line"]
    processed = F.col("delivery_sync.processed")
    return sol.select(
        F.col("id").alias("line_id"),
        processed.eqNullSafe(True).alias("is_true"),
        F.coalesce(processed == F.lit(False), F.lit(False)).alias("is_false"),
        processed.isNull().alias("is_null"),
    )


def filter_day(spark: SparkSession, source) -> DataFrame:
    """A timestamp falls on a given calendar day."""
    o = as_tables(spark, source)["sale_order"]
    return o.filter(F.to_date("confirmation_date") == F.lit(DAY)).select(
        F.col("id").alias("order_id"), "confirmation_date"
    )


def case_when(spark: SparkSession, source) -> DataFrame:
    """First matching branch wins; without ELSE an unmatched row gives null."""
    p = as_tables(spark, source)["product"]
    band = (
        F.when(F.col("list_price") >= 6000, "high")
        .when(F.col("list_price") >= 1000, "mid")
        .when(F.col("list_price") > 0, "low")
    )
    return p.select(F.col("id").alias("product_id"), band.alias("price_band"))


def named_subquery(spark: SparkSession, source) -> DataFrame:
    """A named intermediate result (a CTE) reused by the final query."""
    t = as_tables(spark, source)
    per_agent = t["sale_order"].groupBy("partner_id").agg(F.count(F.lit(1)).alias("orders"))
    agents = t["res_partner"].select(F.col("id").alias("partner_id"), F.col("name").alias("agent_name"))
    return per_agent.join(agents, "partner_id", "inner").select(
        F.col("partner_id").alias("agent_id"), "agent_name", "orders"
    )


# ---------------------------------------------------------------- joins


def join_inner(spark: SparkSession, source) -> DataFrame:
    """Multi-way inner join: a row missing any side disappears."""
    t = as_tables(spark, source)
    lines = t["sale_order_line"].select(F.col("id").alias("line_id"), "order_id", "product_id")
    orders = t["sale_order"].select(F.col("id").alias("order_id"), F.col("name").alias("order_number"))
    prods = t["product"].select(F.col("id").alias("product_id"), F.col("default_code").alias("product_code"))
    return lines.join(orders, "order_id").join(prods, "product_id").select("line_id", "order_number", "product_code")


def join_left(spark: SparkSession, source) -> DataFrame:
    """Chain of left joins: an order without lines keeps one row of nulls."""
    t = as_tables(spark, source)
    orders = t["sale_order"].select(F.col("id").alias("order_id"))
    lines = t["sale_order_line"].select(F.col("id").alias("line_id"), "order_id", "product_id")
    prods = t["product"].select(F.col("id").alias("product_id"), F.col("default_code").alias("product_code"))
    return orders.join(lines, "order_id", "left").join(prods, "product_id", "left").select(
        "order_id", "line_id", "product_code"
    )


def join_self_roles(spark: SparkSession, source) -> DataFrame:
    """One table in several roles: the order's agent, customer and associate, and a category's parent."""
    t = as_tables(spark, source)
    rp = t["res_partner"]
    o = t["sale_order"].select(F.col("id").alias("order_id"), "partner_id", "customer_id", "associate_id")
    for key, role in (("partner_id", "agent"), ("customer_id", "customer"), ("associate_id", "associate")):
        side = rp.select(F.col("id").alias(f"_{role}"), F.col("name").alias(f"{role}_name"))
        o = o.join(side, o[key] == side[f"_{role}"], "left").drop(f"_{role}")
    return o.select("order_id", "agent_name", "customer_name", "associate_name")


def join_bridge(spark: SparkSession, source) -> DataFrame:
    """Many-to-many through a link list: each order line with every invoice line billing it."""
    t = as_tables(spark, source)
    billed = t["invoice_line"].select(
        F.col("id").alias("invoice_line_id"), F.explode(F.array_distinct("sale_line_ids")).alias("line_id")
    )
    lines = t["sale_order_line"].select(F.col("id").alias("line_id"))
    return lines.join(billed, "line_id", "inner")


def join_expression(spark: SparkSession, source) -> DataFrame:
    """Join on a key computed from text: the order id inside a return's reference."""
    t = as_tables(spark, source)
    r = t["return_line"].select(F.col("id").alias("return_line_id"), ref_record_id("ref").alias("order_id"))
    o = t["sale_order"].select(F.col("id").alias("order_id"), F.col("name").alias("order_number"))
    return r.join(o, "order_id", "inner").select("return_line_id", "order_id", "order_number")


def join_with_predicate(spark: SparkSession, source) -> DataFrame:
    """Extra conditions in the join: lines of orders in done or progress due 2018-03-17."""
    t = as_tables(spark, source)
    o = t["sale_order"].filter(
        F.col("state").isin("done", "progress") & (F.col("date_delivery") == F.lit(dt.date(2018, 3, 17)))
    ).select(F.col("id").alias("order_id"))
    return t["sale_order_line"].join(o, "order_id", "inner").select(F.col("id").alias("line_id"), "order_id")


def join_left_filtered(spark: SparkSession, source) -> DataFrame:
    """A left join turned inner by a filter on the right side: lines with a done move."""
    t = as_tables(spark, source)
    pl = t["purchase_line"].select(F.col("id").alias("line_id"))
    moves = t["stock_move"].select(F.col("id").alias("move_id"), F.col("purchase_line_id").alias("line_id"), "state")
    joined = pl.join(moves, "line_id", "left").filter(F.col("state") == "done")
    return joined.select("line_id", "move_id").distinct()


def join_aggregates(spark: SparkSession, source) -> DataFrame:
    """Separately aggregated facts aligned per product: ordered and invoiced quantity."""
    t = as_tables(spark, source)
    ordered = t["sale_order_line"].groupBy("product_id").agg(F.sum("product_uom_qty").alias("ordered"))
    invoiced = t["invoice_line"].groupBy("product_id").agg(F.sum("quantity").alias("invoiced"))
    prods = t["product"].select(F.col("id").alias("product_id"))
    rows = prods.join(ordered, "product_id", "left").join(invoiced, "product_id", "left")
    return rows.select("product_id", dbl("ordered").alias("ordered"), dbl("invoiced").alias("invoiced"))


def join_semi(spark: SparkSession, source) -> DataFrame:
    """Orders with at least one line, each once however many lines it has."""
    t = as_tables(spark, source)
    return t["sale_order"].join(t["sale_order_line"].select(F.col("order_id").alias("id")), "id", "left_semi").select(
        F.col("id").alias("order_id")
    )


def join_anti(spark: SparkSession, source) -> DataFrame:
    """Orders without any line."""
    t = as_tables(spark, source)
    return t["sale_order"].join(t["sale_order_line"].select(F.col("order_id").alias("id")), "id", "left_anti").select(
        F.col("id").alias("order_id")
    )


def correlated_sum(spark: SparkSession, source) -> DataFrame:
    """A per-row sum from another table, 0 when there is nothing to sum."""
    t = as_tables(spark, source)
    value = t["sale_order_line"].groupBy("order_id").agg(
        F.sum(F.col("product_uom_qty") * F.col("price_unit")).alias("lines_value")
    )
    orders = t["sale_order"].select(F.col("id").alias("order_id"))
    return orders.join(value, "order_id", "left").select(
        "order_id", dbl(F.coalesce("lines_value", F.lit(0))).alias("lines_value")
    )


# ---------------------------------------------------------------- aggregates


def agg_sum(spark: SparkSession, source) -> DataFrame:
    """Grouped sums of a column and of an expression."""
    sol = as_tables(spark, source)["sale_order_line"]
    return sol.groupBy("product_id").agg(
        dbl(F.sum("product_uom_qty")).alias("qty"),
        dbl(F.sum(F.col("product_uom_qty") * F.col("price_unit"))).alias("value"),
    )


def agg_avg(spark: SparkSession, source) -> DataFrame:
    """Grouped mean ignoring nulls; null when every value is null."""
    rl = as_tables(spark, source)["requisition_line"]
    return rl.groupBy("product_id").agg(dbl(F.round(F.avg("qty_available"), 4)).alias("avg_qoh"))


def agg_count(spark: SparkSession, source) -> DataFrame:
    """Counts per key including a computed day key."""
    o = as_tables(spark, source)["sale_order"]
    return o.groupBy("partner_id", "date_delivery", F.to_date("create_date").alias("date_created")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def agg_max(spark: SparkSession, source) -> DataFrame:
    """Latest date per group."""
    pl = as_tables(spark, source)["purchase_line"]
    return pl.groupBy("product_id").agg(F.max("date_order").alias("last_ordered"))


def agg_having(spark: SparkSession, source) -> DataFrame:
    """Groups kept by their size: customers with more than one order."""
    o = as_tables(spark, source)["sale_order"].filter(F.col("customer_id").isNotNull())
    return o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") > 1)


def agg_dependent_columns(spark: SparkSession, source) -> DataFrame:
    """Group by an id and carry columns that depend on it, by grouping on them too."""
    t = as_tables(spark, source)
    rows = t["sale_order"].join(t["sale_order_line"].select(F.col("order_id").alias("id")), "id", "inner")
    return rows.groupBy(F.col("id").alias("order_id"), "name", "state").agg(F.count(F.lit(1)).alias("lines"))


def agg_global_count(spark: SparkSession, source) -> DataFrame:
    """The size of a whole result, as one row."""
    sol = as_tables(spark, source)["sale_order_line"]
    return sol.filter(F.col("delivery_sync.processed") == F.lit(False)).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- top-1 per key, sorts, set operations


def latest_per_key_moves(spark: SparkSession, source) -> DataFrame:
    """The latest move per product by write time: a null time counts as latest, ties to the highest id."""
    sm = as_tables(spark, source)["stock_move"].select("product_id", "id", "write_date")
    return latest_per_key(sm, ["product_id"], "write_date", "id").select(
        "product_id", F.col("id").alias("move_id"), "write_date"
    )


def first_per_key_codes(spark: SparkSession, source) -> DataFrame:
    """One product per code (null codes form one group): the one with the smallest id."""
    p = as_tables(spark, source)["product"].select(F.col("default_code").alias("code"), F.col("id").alias("product_id"))
    return first_per_key(p, ["code"], ["product_id"])


def sort_ascending(spark: SparkSession, source) -> DataFrame:
    """Several keys ascending, nulls last, ending on a unique id."""
    p = as_tables(spark, source)["product"]
    return p.orderBy(F.asc_nulls_last("default_code"), F.asc_nulls_last("name"), "id").select(
        F.col("id").alias("product_id"), F.col("default_code").alias("code"), "name"
    )


def sort_descending(spark: SparkSession, source) -> DataFrame:
    """Newest first with nulls first."""
    a = as_tables(spark, source)["audit_line"].dropDuplicates(["id"])
    return a.orderBy(F.desc_nulls_first("write_date"), F.desc("id")).select(F.col("id").alias("change_id"), "write_date")


def union_distinct(spark: SparkSession, source) -> DataFrame:
    """Products ordered or invoiced, each once."""
    t = as_tables(spark, source)
    return t["sale_order_line"].select("product_id").unionByName(t["invoice_line"].select("product_id")).distinct()


def union_all(spark: SparkSession, source) -> DataFrame:
    """Partners of every order as agent, then as customer, duplicates kept."""
    o = as_tables(spark, source)["sale_order"]
    agents = o.select(F.col("id").alias("order_id"), F.col("partner_id").alias("partner"), F.lit("agent").alias("role"))
    customers = o.select(F.col("id").alias("order_id"), F.col("customer_id").alias("partner"), F.lit("customer").alias("role"))
    return agents.unionByName(customers)


# ---------------------------------------------------------------- scalar functions


def fn_arithmetic(spark: SparkSession, source) -> DataFrame:
    """Add, subtract, multiply and divide on decimals; division by zero gives null."""
    pl = as_tables(spark, source)["purchase_line"]
    return pl.select(
        F.col("id").alias("line_id"),
        dbl(F.col("product_qty") + 1).alias("plus_one"),
        dbl(F.col("product_qty") - 1).alias("minus_one"),
        dbl(F.col("product_qty") * F.col("uom_factor")).alias("times_factor"),
        dbl(base_qty()).alias("over_factor"),
    )


def fn_round(spark: SparkSession, source) -> DataFrame:
    """Rounding to 1 and 2 places, ties away from zero, on exact decimals."""
    pl = as_tables(spark, source)["purchase_line"]
    return pl.select(
        F.col("id").alias("line_id"), dbl(rounded(base_qty(), 1)).alias("r1"), dbl(rounded(base_qty(), 2)).alias("r2")
    )


def fn_coalesce(spark: SparkSession, source) -> DataFrame:
    """First non-null value."""
    p = as_tables(spark, source)["product"]
    return p.select(F.col("id").alias("product_id"), F.coalesce("default_code", "name", F.lit("-")).alias("label"))


def fn_cast(spark: SparkSession, source) -> DataFrame:
    """Casts to double, integer and date; a cast of bad text gives null."""
    rl = as_tables(spark, source)["requisition_line"]
    return rl.select(
        F.col("id").alias("line_id"),
        dbl("product_qty").alias("qty_double"),
        F.col("product_qty").cast("int").alias("qty_int"),
        F.to_date("requisition_date").alias("day"),
        F.expr("try_cast(category AS INT)").alias("category_number"),
    )


def fn_split_part(spark: SparkSession, source) -> DataFrame:
    """The n-th comma-separated field, counted from 1; empty when missing."""
    r = as_tables(spark, source)["return_line"]
    return r.select(
        F.col("id").alias("return_line_id"),
        F.split_part(F.col("ref"), F.lit(","), F.lit(1)).alias("model"),
        F.split_part(F.col("ref"), F.lit(","), F.lit(2)).alias("record"),
    )


def fn_date_shift(spark: SparkSession, source) -> DataFrame:
    """A date plus or minus days."""
    o = as_tables(spark, source)["sale_order"]
    return o.select(
        F.col("id").alias("order_id"),
        F.date_add("date_order", 1).alias("next_day"),
        F.date_sub("date_order", 30).alias("month_before"),
    )


def fn_weekday(spark: SparkSession, source) -> DataFrame:
    """Upper-case day name and day number with Monday as 0."""
    o = as_tables(spark, source)["sale_order"]
    return o.select(
        F.col("id").alias("order_id"), day_name(F.col("date_order")).alias("day_name"), F.weekday("date_order").alias("weekday")
    )


def fn_date_text(spark: SparkSession, source) -> DataFrame:
    """ISO date text and back."""
    o = as_tables(spark, source)["sale_order"]
    text = F.date_format("date_order", "yyyy-MM-dd")
    return o.select(F.col("id").alias("order_id"), text.alias("day_text"), F.to_date(text, "yyyy-MM-dd").alias("day"))


def fn_run_date(spark: SparkSession, source, d=DAY) -> DataFrame:
    """The run date as a literal column: reports take it as a parameter, never from the clock."""
    o = as_tables(spark, source)["sale_order"]
    return o.select(F.col("id").alias("order_id"), F.lit(d).alias("date_report"))


# ---------------------------------------------------------------- SQL with bound values

CONFIRMED_LINES_OF_DAY = """
SELECT o.id AS order_id, o.name AS order_number, l.id AS line_id,
       CAST(l.product_uom_qty * l.price_unit AS DOUBLE) AS line_value
FROM sale_order o JOIN sale_order_line l ON l.order_id = o.id
WHERE o.date_order = :d AND o.state IN (:state_a, :state_b)
"""


def parameterised_query(spark: SparkSession, source, d=DAY) -> DataFrame:
    """SQL text over the source tables with the run day and states bound as parameters."""
    return run_sql(
        spark,
        source,
        CONFIRMED_LINES_OF_DAY,
        {"d": d, "state_a": "sale", "state_b": "done"},
        names=["sale_order", "sale_order_line"],
    )
