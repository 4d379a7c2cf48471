"""Joins that attach products, categories and partner roles to order lines.

A partner plays several roles on an order: the agent (``partner_id``), the
customer (``customer_id``), the sales associate (``associate_id`` of the
order, or of the agent) and the editor of an audited record (``user_id``).
:func:`with_partner` attaches one role under a prefix so several roles can
sit side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.operators import lookups
from dukaflow.sources.tables import Tables


def with_partner(
    df: DataFrame, t: Tables, key: str, prefix: str, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join partner ``df[key]`` and add ``{prefix}_{col}`` for each column."""
    role = t["res_partner"].select(
        F.col("id").alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns]
    )
    return df.join(role, df[key] == role[f"_{prefix}_key"], how).drop(f"_{prefix}_key")


def with_product(df: DataFrame, t: Tables, *extra: str, categories: bool = False, how: str = "left") -> DataFrame:
    """Join ``df.product_id`` to product code, name and chosen extra columns."""
    prod = (
        lookups.products_with_category(t, *extra)
        if categories
        else lookups.products(t, *extra)
    )
    return df.join(prod, "product_id", how)


def order_lines(orders: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    """Orders (with ``order_id``) joined to their lines; ``line_id``, ``product_id``,
    ``line_name``, ``product_uom_qty``, ``price_unit`` are added."""
    lines = t["sale_order_line"].select(
        F.col("id").alias("line_id"),
        "order_id",
        "product_id",
        F.col("name").alias("line_name"),
        "product_uom_qty",
        "price_unit",
    )
    return orders.join(lines, "order_id", how)


def orders_of(t: Tables, condition: Column, *columns: str) -> DataFrame:
    """Orders meeting ``condition`` with ``order_id`` and the chosen columns."""
    return t["sale_order"].filter(condition).select(F.col("id").alias("order_id"), *columns)


def line_value() -> Column:
    return F.col("product_uom_qty") * F.col("price_unit")


AGENT_ROUTE = ("name", "route_id", "route_name", "depot", "location_name", "latitude", "longitude")


def enriched_lines(lines: DataFrame, t: Tables) -> DataFrame:
    """Lines with product, leaf and parent category and the agent's route and place.

    ``lines`` must carry ``product_id`` and ``partner_id`` (the agent).
    Every lookup is a left join.
    """
    out = with_product(lines, t, "list_price", "weight", categories=True)
    return with_partner(out, t, "partner_id", "agent", AGENT_ROUTE)
