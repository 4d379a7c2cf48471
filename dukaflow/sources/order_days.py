"""A copy of the order lines laid out by order day, so that one-day reports read one day.

The order line table carries no date, so a report on one day's orders reads
all of it. This copy holds each line in the folder of its order's day. A
refresh compares a checksum per day with the one noted when the day was last
written, and writes only the days that differ.

Folders are never changed once written. ``days`` notes, per version, in which
run's folder each day lies; a version is a single file and thus there or not. A
refresh that was stopped has noted nothing, so readers still see the version
before it. Folders that the latest version no longer names may be removed by
age. One refresh at a time may run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.functions.calendar import check_range
from dukaflow.sources.schemas import SOURCE_SCHEMAS
from dukaflow.sources.tables import Tables

DAY = "date_order"
NOTED = "date_order date, lines long, checksum decimal(38,0), run string, version long"


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """The days of the latest version; none when there is no copy yet."""
    try:
        noted = spark.read.schema(NOTED).parquet(f"{root}/days")
    except AnalysisException:
        return spark.createDataFrame([], NOTED)
    return noted.filter(F.col("version") == noted.agg(F.max("version")).first()[0])


def refresh_order_days(t: Tables, root: str) -> int:
    """Bring the copy under ``root`` up to date with the source tables; the number of days written.

    Lines whose order is unknown stand under a null day. New, changed and
    removed lines and orders that moved to another day are all taken in.
    """
    spark, root = t.spark, root.rstrip("/")
    orders = t["sale_order"].select(F.col("id").alias("order_id"), DAY)
    lines = t["sale_order_line"].join(orders, "order_id", "left")
    columns = sorted(lines.columns)
    present = lines.groupBy(DAY).agg(
        F.count("*").alias("lines"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("checksum")
    )
    # both lists have one row per calendar day
    latest = _latest(spark, root).collect()
    noted = {r[DAY]: r for r in latest if r["lines"]}
    today = {r[DAY]: r for r in present.collect()}
    changed = [d for d, r in today.items() if d not in noted or (r["lines"], r["checksum"]) != (noted[d]["lines"], noted[d]["checksum"])]
    if not changed and noted.keys() == today.keys():
        return 0
    run = uuid.uuid4().hex[:12]
    if changed:
        days = spark.createDataFrame([(d,) for d in changed], "day date")
        moved = lines.join(days, F.col(DAY).eqNullSafe(F.col("day")), "left_semi")
        # a day with very many lines is split over several files, small days share a task
        moved.hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{root}/lines/run={run}")
    version = 1 + max((r["version"] for r in latest), default=0)
    rows = [(d, r["lines"], r["checksum"], run if d in changed else noted[d]["run"], version) for d, r in today.items()]
    if None not in today:
        rows.append((None, 0, None, None, version))  # so that a version without any lines is noted as well
    spark.createDataFrame(rows, NOTED).coalesce(1).write.mode("append").parquet(f"{root}/days")
    return len(changed)


def order_days(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Order lines of the copy with their ``date_order``: all, or those of the days ``[start, end)``, whose folders alone are read."""
    root = root.rstrip("/")
    noted = _latest(spark, root).filter("lines > 0")
    if start is not None:
        start, end = check_range(start, end)
        noted = noted.filter((F.col(DAY) >= F.lit(start)) & (F.col(DAY) < F.lit(end)))
    schema = f"{SOURCE_SCHEMAS['sale_order_line']}, {DAY} date"
    folders = [f"{root}/lines/run={r['run']}/{DAY}={r[DAY] or '__HIVE_DEFAULT_PARTITION__'}" for r in noted.collect()]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/lines").parquet(*folders)


def tables_of_days(t: Tables, root: str, start, end) -> Tables:
    """The source tables with the order lines of the days ``[start, end)`` read from the copy.

    For reports on orders placed on those days, which give the same rows as from the whole table.
    """
    frames = {name: t[name] for name in t}
    return Tables(t.spark, frames=frames | {"sale_order_line": order_days(t.spark, root, start, end).drop(DAY)})
