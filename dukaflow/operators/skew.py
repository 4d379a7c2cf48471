"""Salted equi-joins for keys that may hold a large share of one side's rows.

Each left row gets a salt in ``[0, buckets)`` from a hash of its values, so a
task that is run again salts its rows as before, and every right row is
repeated once per salt, so one hot key is spread over ``buckets`` tasks. Every
left row still meets exactly the right rows of its key, so the result is the
same as the plain join. Batch plans leave this to adaptive skew-join
splitting; streaming micro-batches, which do not re-plan at run time, use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", buckets: int = 16) -> DataFrame:
    """``left.join(right, key, how)`` with the key salted over ``buckets`` tasks."""
    if how not in ("inner", "left"):
        raise ValueError("a salted join keeps every left row once only for inner and left joins")
    salted_left = left.withColumn(SALT, F.pmod(F.xxhash64(*left.columns), F.lit(buckets)).cast("int"))
    repeated_right = right.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_left.join(repeated_right, [key, SALT], how).drop(SALT)
