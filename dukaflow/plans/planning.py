"""Stock planning: month-end balances, what to reorder now, and the demand of the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dukaflow.functions.calendar import SUNDAY, in_days, to_day
from dukaflow.functions.measures import base_qty, dbl, rounded
from dukaflow.operators.facts import aligned_sums
from dukaflow.operators.stock import LOCATION_STOCK_ALL, counted_moves
from dukaflow.plans.inventory import SALES_WINDOW_DAYS, WORKING_DAYS_PER_WINDOW
from dukaflow.plans.purchasing import DEFAULT_DAY
from dukaflow.sources.tables import Tables, as_tables

STOCK_LOCATIONS = (12, 13, 61)
ON_THE_WAY_STATES = ("assigned", "waiting")
NO_DEMAND_STATES = ("draft", "cancel", "rejected")
#: Days that a forecast covers.
HORIZON = 28
#: Days of history that a rate of demand may be taken over, and the shares of such a rate that are tried as forecast.
WINDOWS = (SALES_WINDOW_DAYS, 91, 364)
SHARES = (0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
#: Stands for the plain average of the sales window over its fixed number of working days.
PLAIN = 0
#: Past periods of HORIZON days that the candidates are tried on.
TRIALS = 2


# ---------------------------------------------------------------- month-end stock


def month_end_stock(spark: SparkSession, source, locations=STOCK_LOCATIONS) -> DataFrame:
    """Closing stock and its value per location and product at every month end.

    Each location is kept apart, so a transfer between two of them leaves one
    and enters the other. A location's product has a row for every month from
    its first move to the last month in which anything moved. Moves are summed
    per month first, so the running balance sorts one row per month, however
    often a product moves.
    """
    t = as_tables(spark, source)
    locations = sorted({int(x) for x in locations})
    source_id, dest_id = F.col("location_id"), F.col("location_dest_id")
    moves = (
        t["stock_move"]
        .filter((F.col("state") == "done") & (source_id != dest_id) & (source_id.isin(locations) | dest_id.isin(locations)))
        .select("id", "product_id", "product_qty", "uom_factor", "location_id", "location_dest_id", "write_date")
        .dropDuplicates(["id"])
    )
    qty, none = F.coalesce(base_qty(), F.lit(0)), F.lit(0)
    ends = F.array(
        F.struct(dest_id.alias("location_id"), qty.alias("in_qty"), none.cast("decimal(38,18)").alias("out_qty")),
        F.struct(source_id.alias("location_id"), none.cast("decimal(38,18)").alias("in_qty"), qty.alias("out_qty")),
    )
    monthly = (
        moves.select("product_id", F.trunc("write_date", "month").alias("month"), F.inline(ends))
        .filter(F.col("location_id").isin(locations) & F.col("month").isNotNull())
        .groupBy("location_id", "product_id", "month")
        .agg(F.sum("in_qty").alias("in_qty"), F.sum("out_qty").alias("out_qty"))
    )
    by_month = Window.partitionBy("location_id", "product_id").orderBy("month")
    last_month = monthly.agg(F.max("month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    months = (
        monthly.withColumn("closing", F.sum(F.col("in_qty") - F.col("out_qty")).over(by_month))
        .withColumn("until", until)
        .select(
            "location_id", "product_id", "in_qty", "out_qty", rounded("closing", 2).alias("closing"),
            F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("gap", "month"),
        )
    )
    moved = F.col("gap") == 0
    price = t["product"].select(F.col("id").alias("product_id"), "standard_price")
    return months.join(price, "product_id", "left").select(
        "location_id",
        "product_id",
        F.last_day("month").alias("month_end"),
        dbl(F.when(moved, rounded("in_qty", 2)).otherwise(none)).alias("in_qty"),
        dbl(F.when(moved, rounded("out_qty", 2)).otherwise(none)).alias("out_qty"),
        dbl("closing").alias("closing_qty"),
        dbl(F.col("closing") * F.col("standard_price")).alias("value"),
    )


# ---------------------------------------------------------------- reorder proposal


def reorder_proposal(
    spark: SparkSession,
    source,
    d=DEFAULT_DAY,
    locations=LOCATION_STOCK_ALL,
    exclude_sundays: bool = True,
    open_ended: bool = False,
) -> DataFrame:
    """How much of each product under a reorder rule to buy now.

    The projected stock is what lies in ``locations``, plus what is on the way
    there, minus what orders in progress still ask for after ``d``. When it is
    under the rule's minimum, the proposal fills it up to the rule's upper
    limit. ``daily_sales`` covers the 30 days up to ``d``, without Sundays if
    ``exclude_sundays``, and later days as well if ``open_ended``.
    """
    t = as_tables(spark, source)
    day = to_day(d)
    moves = counted_moves(t["stock_move"], locations, "state", states=("done", *ON_THE_WAY_STATES))
    done = F.col("state") == "done"
    stock = moves.groupBy("product_id").agg(
        rounded(F.sum(F.when(done, F.col("inflow") - F.col("outflow"))), 1).alias("on_hand"),
        rounded(F.sum(F.when(~done, F.col("inflow"))), 1).alias("incoming"),
    )
    waiting = (F.col("state") == "progress") & (F.col("date_order") < F.lit(day)) & (F.col("date_delivery") > F.lit(day))
    orders = t["sale_order"].filter(waiting).select(F.col("id").alias("order_id"))
    demand = t["sale_order_line"].join(orders, "order_id").select("product_id", F.col("product_uom_qty").alias("pending"))
    invoiced = F.col("date_invoice") >= F.lit(day - dt.timedelta(days=SALES_WINDOW_DAYS))
    if not open_ended:
        invoiced = invoiced & (F.col("date_invoice") <= F.lit(day))
    if exclude_sundays:
        invoiced = invoiced & (F.weekday("date_invoice") != SUNDAY)
    sales = (
        t["invoice_line"]
        .filter((F.col("state") != "cancel") & F.col("number").startswith("SAJ") & invoiced)
        .select("product_id", F.col("quantity").alias("sold"))
    )
    known = aligned_sums(["product_id"], stock, demand, sales)
    rules = (
        t["product"]
        .filter(F.col("reorder_active").eqNullSafe(True) & F.col("can_stock").eqNullSafe(True))
        .select(F.col("id").alias("product_id"), F.col("default_code").alias("code"), "reorder_min", "reorder_max")
    )
    on_hand, incoming, pending, sold = (F.coalesce(c, F.lit(0)) for c in ("on_hand", "incoming", "pending", "sold"))
    low, high, forecast = F.col("reorder_min"), F.col("reorder_max"), on_hand + incoming - pending
    missing = F.when(forecast < low, F.greatest(low, high) - forecast).otherwise(F.lit(0))
    return rules.join(known, "product_id", "left").select(
        "product_id",
        "code",
        dbl(on_hand).alias("on_hand"),
        dbl(incoming).alias("incoming"),
        dbl(pending).alias("pending"),
        dbl(forecast).alias("forecast"),
        dbl(F.when(low.isNotNull() & high.isNotNull(), missing)).alias("order_qty"),
        (dbl(sold) / F.lit(float(WORKING_DAYS_PER_WINDOW))).alias("daily_sales"),
    )


# ---------------------------------------------------------------- demand forecast


def daily_demand(t: Tables, day: dt.date) -> DataFrame:
    """``product_id, day, qty``: what was ordered up to ``day``; orders that never counted are left out."""
    orders = (
        t["sale_order"]
        .filter(~F.col("state").isin(*NO_DEMAND_STATES) & (F.col("date_order") <= F.lit(day)))
        .select(F.col("id").alias("order_id"), F.col("date_order").alias("day"))
    )
    lines = t["sale_order_line"].filter(F.col("product_id").isNotNull()).select("order_id", "product_id", "product_uom_qty")
    return lines.join(orders, "order_id").groupBy("product_id", "day").agg(F.sum("product_uom_qty").cast("double").alias("qty"))


def _working_days(first: Column, last: Column) -> Column:
    return F.size(F.filter(F.sequence(first, last), lambda x: F.weekday(x) != SUNDAY))


def demand_forecast(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Expected demand per product for each working day of the four weeks after ``d``.

    A product is expected to sell a share of its average daily demand over the
    last month, quarter or year. Which share of which average serves best is
    learned from the past: every choice forecasts the last two periods of four
    weeks from the days before them, and the one with the smallest sum of
    errors over all products is taken. Most products sell rarely, and for
    those less than the average is the better guess. The plain average of 30
    days takes part too; it is the forecast while there are no four weeks of
    history before a period to learn from. The days of a week share its demand
    as they did in the past. Nothing after ``d`` is read.
    """
    t = as_tables(spark, source)
    day = to_day(d)
    daily = daily_demand(t, day)
    working = F.weekday("day") != SUNDAY
    origins = [day - dt.timedelta(days=HORIZON * k) for k in range(TRIALS + 1)]

    def sold_between(first: dt.date, last: dt.date, also: Column = F.lit(True)) -> Column:
        inside = F.col("day").between(F.lit(first), F.lit(last)) & also
        return F.sum(F.when(inside, F.col("qty")).otherwise(F.lit(0.0)))

    trials = range(1, TRIALS + 1)
    starts = {(k, w): origin - dt.timedelta(days=w) for k, origin in enumerate(origins) for w in WINDOWS}
    sums = daily.groupBy("product_id").agg(
        *[sold_between(start, origins[k]).alias(f"sold_{k}_{w}") for (k, w), start in starts.items()],
        *[sold_between(origins[k] + dt.timedelta(days=1), origins[k - 1], working).alias(f"true_{k}") for k in trials],
    ).withColumn("first_day", daily.agg(F.min("day")).scalar())

    def rate(k: int, w: int) -> Column:
        """Demand per working day over the ``w`` days before an origin, or those on record; ``PLAIN``: over a fixed 26."""
        if w == PLAIN:
            return F.col(f"sold_{k}_{SALES_WINDOW_DAYS}") / WORKING_DAYS_PER_WINDOW
        start = F.least(F.greatest(F.lit(starts[k, w]), "first_day"), F.lit(origins[k]))
        return F.col(f"sold_{k}_{w}") / F.greatest(_working_days(start, F.lit(origins[k])), F.lit(1))

    def error(k: int, w: int, share: float) -> Column:
        has_history = F.col("first_day") <= F.lit(origins[k] - dt.timedelta(days=HORIZON))
        missed = F.abs(rate(k, w) * share * (HORIZON * 6 // 7) - F.col(f"true_{k}"))
        return F.sum(F.when(has_history, missed).otherwise(F.lit(0.0)))

    choices = [(PLAIN, 1.0)] + [(w, share) for w in WINDOWS for share in SHARES]
    tried = [
        F.struct(sum(error(k, w, share) for k in trials).alias("error"), F.lit(w).alias("days"), F.lit(share).alias("share"))
        for w, share in choices
    ]
    best = sums.agg(F.least(*tried).alias("best")).select("best").scalar()
    week = daily.agg(
        *[F.sum(F.when(F.weekday("day") == n, F.col("qty")).otherwise(F.lit(0.0))).alias(f"on_{n}") for n in range(SUNDAY)]
    )
    total = sum(F.col(f"on_{n}") for n in range(SUNDAY))
    profile = week.select(
        F.array(*[F.when(total > 0, F.col(f"on_{n}") * SUNDAY / total).otherwise(F.lit(1.0)) for n in range(SUNDAY)])
    ).scalar()
    level = F.coalesce(*[F.when(F.col("best.days") == w, rate(0, w)) for w in (PLAIN, *WINDOWS)]) * F.col("best.share")
    coming = [day + dt.timedelta(days=n) for n in range(1, HORIZON + 1)]
    days = F.array(*[F.lit(x) for x in coming if x.weekday() != SUNDAY])
    return (
        sums.withColumn("best", best)
        .select("product_id", level.alias("level"), F.explode(days).alias("day"))
        .select("product_id", "day", F.greatest(F.col("level") * F.get(profile, F.weekday("day")), F.lit(0.0)).alias("forecast"))
    )
