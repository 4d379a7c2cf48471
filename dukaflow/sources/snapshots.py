"""Append-only daily snapshot tables.

A snapshot table is a Parquet folder partitioned by ``date_report``. Loads
never update: a row is stored only when its natural key is not stored yet,
and within one batch the first row per key wins (first by ``date_report``,
then by the remaining columns, so the choice is deterministic). Keys compare
null-safe, as in a GROUP BY. Because stored keys are skipped, re-running a
load, or restarting it after a stop, stores nothing twice.

The batch is staged once as Parquet in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) before it is compared and written: the report is
computed once, the lineage is cut, and an executor lost during the write
does not send the job back to the source tables. How many rows a load stored
is told from the row counts that the table's files carry, before and after it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.session import new_run_dir

PARTITION = "date_report"


@dataclass(frozen=True)
class SnapshotSpec:
    """A snapshot table: its name, natural key and declared schema."""

    name: str
    keys: tuple[str, ...]
    schema: str
    partition: str | None = PARTITION

    @property
    def columns(self) -> list[str]:
        fields = re.split(r",\s*(?=[A-Za-z_][A-Za-z0-9_]*\s)", self.schema)
        return [f.strip().split(" ", 1)[0] for f in fields]


def table_path(root: str, spec: SnapshotSpec) -> str:
    return f"{root.rstrip('/')}/{spec.name}"


def ensure_table(spark: SparkSession, path: str, spec: SnapshotSpec) -> None:
    """Create an empty table with the declared schema when none exists at ``path``."""
    try:
        spark.read.schema(spec.schema).parquet(path).limit(0).collect()
    except AnalysisException:
        _writer(spark.createDataFrame([], spec.schema), spec).parquet(path)


def _writer(df: DataFrame, spec: SnapshotSpec):
    writer = df.write.mode("append")
    return writer.partitionBy(spec.partition) if spec.partition else writer


def read_table(spark: SparkSession, path: str, spec: SnapshotSpec) -> DataFrame:
    """The stored rows, read with the declared schema."""
    return spark.read.schema(spec.schema).parquet(path)


def first_per_snapshot_key(batch: DataFrame, spec: SnapshotSpec) -> DataFrame:
    """One row per key: the first by ``date_report`` and then the other columns."""
    keys = list(spec.keys)
    rest = [c for c in spec.columns if c not in keys]
    first = [spec.partition] if spec.partition in rest else []
    order = first + [c for c in rest if c not in first]
    best = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)])).alias("_best")
    picked = batch.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order)]).select(
        *spec.columns
    )


def not_stored(candidates: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` whose key (compared null-safe) is not in ``stored``."""
    right = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    cond = None
    for k in keys:
        eq = candidates[k].eqNullSafe(right[f"_stored_{k}"])
        cond = eq if cond is None else cond & eq
    return candidates.join(right, cond, "left_anti")


def rows_per_day(table: DataFrame, name: str) -> DataFrame:
    """``date_report`` and the number of its rows; of a table partitioned by day only the files' own counts are read."""
    return table.groupBy(PARTITION).agg(F.count(F.lit(1)).alias(name))


@dataclass
class LoadResult:
    """The rows offered to one snapshot table, and how many it held per ``date_report`` before and after."""

    table_name: str
    offered: DataFrame
    before: DataFrame
    after: DataFrame

    def per_day(self) -> DataFrame:
        """``table_name, date_report, inserted, duplicates`` for each day with offered rows."""
        counts = rows_per_day(self.offered, "_rows").join(self.before, PARTITION, "left").join(self.after, PARTITION, "left")
        inserted = F.coalesce("_after", F.lit(0)) - F.coalesce("_before", F.lit(0))
        return counts.select(
            F.lit(self.table_name).alias("table_name"),
            PARTITION,
            inserted.alias("inserted"),
            (F.col("_rows") - inserted).alias("duplicates"),
        )

    def totals(self) -> DataFrame:
        """``table_name, inserted, duplicates`` over the whole load; one row even when nothing was offered."""
        return self.per_day().agg(
            F.coalesce(F.sum("inserted"), F.lit(0)).alias("inserted"),
            F.coalesce(F.sum("duplicates"), F.lit(0)).alias("duplicates"),
        ).select(F.lit(self.table_name).alias("table_name"), "inserted", "duplicates")


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared checkpoint folder and read it back.

    Unlike ``DataFrame.checkpoint``, which computes its input a second time
    to save it, this computes it once; the result no longer depends on the
    plan that made it.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def insert_if_absent(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: SnapshotSpec,
    checkpoint: bool = True,
    stored_filter: Column | None = None,
) -> LoadResult | None:
    """Append the rows of ``batch`` whose key is not stored at ``path`` yet.

    With ``checkpoint`` (the default) the offered rows are staged as Parquet
    in the shared folder and a :class:`LoadResult` with their counts is
    returned; one load at a time may write a table. A streaming micro-batch, which Spark already replays from its own progress
    log, passes ``checkpoint=False`` and gets no counts.

    ``stored_filter`` limits the stored rows compared against, e.g. to the
    ``date_report`` partitions of the batch when the key holds the date, so a
    daily load reads one partition of the history instead of all of it.
    """
    ensure_table(spark, path, spec)
    offered = batch.select(*spec.columns)
    if checkpoint:
        offered = stage(spark, offered, f"{spec.name}-offered")
    stored = read_table(spark, path, spec)
    if stored_filter is not None:
        stored = stored.filter(stored_filter)
    counted = None
    if checkpoint:
        # one row per stored day, fixed before the table changes
        days = "date_report date, _before long"
        counted = spark.createDataFrame(rows_per_day(stored, "_before").collect(), days)
    fresh = not_stored(first_per_snapshot_key(offered, spec), stored, spec.keys)
    _writer(fresh, spec).parquet(path)
    if counted is None:
        return None
    now = read_table(spark, path, spec)
    now = now if stored_filter is None else now.filter(stored_filter)
    after = spark.createDataFrame(rows_per_day(now, "_after").collect(), "date_report date, _after long")
    return LoadResult(spec.name, offered, counted, after)
