"""The stock ledger: flows in and out of a set of stock locations.

A move counts for a set of locations when it is ``done`` and crosses the set's
border: inflow when it ends inside and starts outside, outflow the other way.
Moves inside the set, or with an unknown end, count for neither. Quantities
are restated in the base unit (``product_qty / uom_factor``; a 0 or null
factor adds nothing). The feed re-sends some moves identically, so counted
moves are made distinct by id, after filtering so the de-duplicating shuffle
carries only the moves that matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.functions.calendar import ts_in_days
from dukaflow.functions.measures import base_qty

LOCATION_STOCK = (12,)
LOCATION_STOCK_ALL = (12, 61)


def _locations(locations: Iterable[int]) -> list[int]:
    locs = sorted({int(x) for x in locations})
    if not locs:
        raise ValueError("locations must not be empty")
    return locs


def entering(locations: Iterable[int]) -> Column:
    locs = _locations(locations)
    src, dst = F.col("location_id"), F.col("location_dest_id")
    return dst.isin(locs) & src.isNotNull() & ~src.isin(locs)


def leaving(locations: Iterable[int]) -> Column:
    locs = _locations(locations)
    src, dst = F.col("location_id"), F.col("location_dest_id")
    return src.isin(locs) & dst.isNotNull() & ~dst.isin(locs)


def counted_moves(
    moves: DataFrame, locations: Iterable[int], *keep: str, states: tuple[str, ...] = ("done",)
) -> DataFrame:
    """Distinct moves in one of ``states`` crossing the border of ``locations``.

    Columns: ``id``, ``product_id``, any ``keep`` columns, ``inflow`` and
    ``outflow`` (base quantities, 0 on the side that does not apply) and the
    flags ``is_in`` and ``is_out``.
    """
    inn, out = entering(locations), leaving(locations)
    qty = F.coalesce(base_qty("product_qty", "uom_factor"), F.lit(0))
    return (
        moves.filter(F.col("state").isin(*states) & (inn | out))
        .select("id", "product_id", *keep, "product_qty", "uom_factor", "location_id", "location_dest_id")
        .dropDuplicates(["id"])
        .select(
            "id",
            "product_id",
            *keep,
            F.when(inn, qty).otherwise(F.lit(0)).alias("inflow"),
            F.when(out, qty).otherwise(F.lit(0)).alias("outflow"),
            inn.alias("is_in"),
            out.alias("is_out"),
        )
    )


def stock_flow(moves: DataFrame, locations: Iterable[int] = LOCATION_STOCK) -> DataFrame:
    """Inflow and outflow per product and calendar day of ``write_date``."""
    counted = counted_moves(moves, locations, "write_date")
    return counted.groupBy("product_id", F.to_date("write_date").alias("day")).agg(
        F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")
    )


def stock_on_hand(moves: DataFrame, locations: Iterable[int] = LOCATION_STOCK_ALL) -> DataFrame:
    """All-time balance per product: ``qoh = round(inflow - outflow, 1)`` (decimal)."""
    counted = counted_moves(moves, locations)
    return counted.groupBy("product_id").agg(
        F.round(F.sum("inflow") - F.sum("outflow"), 1).alias("qoh")
    )


def trailing_outflow(
    moves: DataFrame,
    start: dt.date,
    end: dt.date,
    locations: Iterable[int] = LOCATION_STOCK,
    days: int = 30,
    products: DataFrame | None = None,
) -> DataFrame:
    """Outflow per product over ``[x - days, x]`` for every run day ``x`` of ``[start, end)``.

    The ledger is first reduced to one row per product and day; each such row
    is then repeated for the run days of the range whose window holds it (at
    most ``days + 1``), which turns the sliding window into an equi-join key
    ``date_report`` with a fixed, small fan-out. Columns: ``product_id``, ``date_report``, ``outflow``.
    """
    lo = start - dt.timedelta(days=days)
    in_window = moves.filter(ts_in_days(F.col("write_date"), lo, end))
    if products is not None:
        in_window = in_window.join(products.select("product_id").distinct(), "product_id", "left_semi")
    daily = (
        counted_moves(in_window, locations, "write_date")
        .filter(F.col("is_out"))
        .withColumn("day", F.to_date("write_date"))
        .groupBy("product_id", "day")
        .agg(F.sum("outflow").alias("outflow"))
    )
    last = end - dt.timedelta(days=1)
    first_run = F.greatest(F.col("day"), F.lit(start))
    last_run = F.least(F.date_add(F.col("day"), days), F.lit(last))
    return (
        daily.withColumn("date_report", F.explode(F.sequence(first_run, last_run)))
        .groupBy("product_id", "date_report")
        .agg(F.sum("outflow").alias("outflow"))
    )
