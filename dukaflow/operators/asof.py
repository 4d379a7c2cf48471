"""The value in force on a day: an as-of join without pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_value_in_force(rows: DataFrame, values: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``rows`` with the last ``value`` of their ``key`` on or before their ``day``, null when there is none.

    ``values`` (``key, day, value``) holds one value per key and day. Both
    frames are stacked and the last known value is carried forward in order of
    days. A window sorts each key in one task, so hand in rows summed per key
    and day: then a key has no more rows than the calendar has days, however
    popular it is. A null ``day`` comes before all others and gets no value.
    """
    known = values.filter(F.col(day).isNotNull()).select(key, day, value, F.lit(True).alias("_known"))
    stacked = rows.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("_known"), F.struct(day, value))).over(so_far)
    return stacked.withColumn(value, latest[value]).filter(~F.col("_known")).drop("_known")
