"""Keep rows whose key occurs a bounded number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keys_by_frequency(
    df: DataFrame, key: str, counted: DataFrame | None = None, lo: int | None = None, hi: int | None = None
) -> DataFrame:
    """Rows of ``df`` whose non-null ``key`` occurs in ``counted`` (default ``df``)
    between ``lo`` and ``hi`` times, both inclusive and optional.

    The count is a partial aggregate, so a key holding a large share of the
    rows is combined map-side; the filter is then a semi-join on the key.
    """
    counted = df if counted is None else counted
    freq = counted.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    if lo is not None:
        freq = freq.filter(F.col("_n") >= lo)
    if hi is not None:
        freq = freq.filter(F.col("_n") <= hi)
    return df.join(freq.select(key), key, "left_semi")
