"""Dimension lookups shared by the reports.

Each function returns a narrow, renamed projection of a dimension table so a
report joins only the columns it shows. No join is hinted: Spark broadcasts a
side only when its measured size is under the broadcast threshold (from file
statistics when planning, from the real shuffle size under adaptive
execution), and falls back to a shuffle join otherwise. The category tree, a
few kilobytes, is broadcast that way; ``product`` and ``res_partner`` grow
with the business and are broadcast only while they stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.sources.tables import Tables


def categories(t: Tables) -> DataFrame:
    """``categ_id``, leaf ``category`` name and its ``parent_category`` name.

    The hierarchy is followed exactly one level; a dangling parent gives a
    null parent name.
    """
    cat = t["product_category"]
    parent = cat.select(F.col("id").alias("_pid"), F.col("name").alias("parent_category"))
    return cat.join(parent, cat["parent_id"] == parent["_pid"], "left").select(
        F.col("id").alias("categ_id"),
        F.col("name").alias("category"),
        "parent_category",
    )


def products(t: Tables, *extra: str) -> DataFrame:
    """``product_id``, ``product_code``, ``product_name`` and any extra product columns."""
    return t["product"].select(
        F.col("id").alias("product_id"),
        F.col("default_code").alias("product_code"),
        F.col("name").alias("product_name"),
        *extra,
    )


def products_with_category(t: Tables, *extra: str, how: str = "left") -> DataFrame:
    """Products with their leaf and parent category names."""
    return products(t, "categ_id", *extra).join(categories(t), "categ_id", how)


def partners(t: Tables, prefix: str, *columns: str) -> DataFrame:
    """A partner role: ``{prefix}_id`` plus the chosen columns renamed ``{prefix}_{col}``."""
    return t["res_partner"].select(
        F.col("id").alias(f"{prefix}_id"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in columns],
    )


def editors(t: Tables) -> DataFrame:
    """``user_id`` to the name of its partner; one partner per login (lowest id)."""
    return t["res_partner"].filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("id", "name"))["name"].alias("changed_by")
    )
