"""The corpus tables: ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Bits of the table that :func:`likely_among` sends to every task: 8 MB, however many ids there are.
MARKS = 1 << 26


def likely_among(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` without most of those whose id ``name`` is not in ``ids``; every row whose id is in it stays.

    Ids are marked in a table of bits by their hash, and rows without a mark
    are dropped where they are read. So a join with ``ids`` need not
    send them through a shuffle first.
    """
    place = F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(MARKS)) + 1  # as text: an int and a long may be equal
    marks = ids.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumn("_bucket", F.bitmap_bucket_number(place))
        .join(F.broadcast(marks), "_bucket")
        .filter(F.getbit(byte, (bit % 8).cast("int")) == 1)
        .select(*rows.columns)
    )
