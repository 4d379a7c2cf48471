"""Run SQL text against the source tables with bound parameters.

The tables are registered as temporary views under their own names, and
values are bound as named parameters (``:d``) by Spark, never spliced into
the text, so a date or a state cannot change the statement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dukaflow.sources.tables import Tables, as_tables


def register_views(spark: SparkSession, source, names=None) -> Tables:
    """Register the source tables (all, or ``names``) as temporary views."""
    t = as_tables(spark, source)
    for name in names or list(t):
        t[name].createOrReplaceTempView(name)
    return t


def run_sql(spark: SparkSession, source, sql: str, args: Mapping[str, object] | None = None, names=None) -> DataFrame:
    """The result of ``sql`` over the source tables, with ``args`` bound by name."""
    register_views(spark, source, names)
    return spark.sql(sql, args=dict(args or {}))
