"""Top-1 per key as an aggregate.

``latest_per_key`` keeps, for each key, the row with the greatest timestamp,
a null timestamp counting as the latest and ties going to the highest id. It
is written as ``max(struct(...))`` rather than a ranking window: the
aggregate combines map-side, so a key that holds a large share of the rows
(one very popular product) is reduced before the shuffle instead of being
sorted whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str = "id",
    nulls_latest: bool = True,
) -> DataFrame:
    """One row per key: greatest ``ts`` (null first if ``nulls_latest``), then greatest ``tiebreak``."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    null_rank = F.col(ts).isNull() if nulls_latest else F.col(ts).isNotNull()
    best = F.max(
        F.struct(
            null_rank.alias("_null_rank"),
            F.col(ts).alias("_ts"),
            F.col(tiebreak).alias("_tie"),
            F.struct(*payload).alias("_row"),
        )
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (a total order makes it deterministic).

    Keys compare null-safe, as in a GROUP BY.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    best = F.min(
        F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.struct(*payload).alias("_row"))
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*")
