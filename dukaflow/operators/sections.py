"""Stack same-shaped results under section titles, keeping the sections in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stacked_sections(sections: list[tuple[str, DataFrame]], title_col: str = "section") -> DataFrame:
    """Union the frames with a title column; rows come out section by section.

    Within a section rows are ordered by all their columns, which also gives
    the range partitioner of the sort many distinct keys to split on, so a
    large section is sorted by many tasks rather than one.
    """
    if not sections:
        raise ValueError("no sections")
    parts = [
        df.withColumn(title_col, F.lit(title)).withColumn("_section_no", F.lit(i))
        for i, (title, df) in enumerate(sections)
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    order = ["_section_no"] + [F.asc_nulls_last(c) for c in sections[0][1].columns]
    return stacked.orderBy(*order).drop("_section_no")
