"""Line up measures of several fact tables on shared keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aligned_sums(keys: Sequence[str], *facts: DataFrame) -> DataFrame:
    """Sums of every measure per key found in any of ``facts``; a measure without rows there is 0.

    Each frame holds ``keys`` and measures of its own. The frames are stacked
    and summed once, so however many there are the rows are shuffled a single
    time, after a partial sum that reduces keys holding a large share of them.
    A chain of outer joins would shuffle once per frame. Null keys are a group.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    measures = [c for c in stacked.columns if c not in keys]
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
