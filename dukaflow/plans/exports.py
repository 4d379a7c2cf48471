"""Spreadsheet-safe forms of the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dukaflow.plans.purchasing import DEFAULT_DAY, confirmed_purchase_orders
from dukaflow.sources.export import timestamps_as_text


def timestamp_text_export(spark: SparkSession, source, d=DEFAULT_DAY) -> DataFrame:
    """Live purchase order lines with their timestamps as spreadsheet-safe text."""
    return timestamps_as_text(confirmed_purchase_orders(spark, source, d))
