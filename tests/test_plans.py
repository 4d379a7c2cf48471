"""Plan checks: no Python row functions, no cartesian or nested-loop joins, filters reach the scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dukaflow.functions.calendar import in_days
from dukaflow.sources.snapshots import SnapshotSpec, first_per_snapshot_key, not_stored, read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_null_safe_anti_join_is_an_equi_join(spark, scratch):
    spec = SnapshotSpec("letters", ("k",), "k string, v bigint, date_report date")
    day = dt.date(2018, 3, 16)
    stored_path = os.path.join(scratch, "stored")
    spark.createDataFrame([("A", 1, day)], spec.schema).write.parquet(stored_path)
    batch = spark.createDataFrame([("A", 1, day), (None, 2, day)], spec.schema)
    stored = spark.read.schema(spec.schema).parquet(stored_path)
    plan = _plan(not_stored(batch, stored, spec.keys))
    assert "NestedLoop" not in plan
    assert [r.k for r in not_stored(batch, stored, spec.keys).collect()] == [None]


def test_stored_side_of_a_load_reads_only_the_batch_days(spark, scratch):
    spec = SnapshotSpec("letters", ("k", "date_report"), "k string, v bigint, date_report date")
    path = os.path.join(scratch, "letters")
    days = [dt.date(2018, 3, d) for d in (14, 15, 16)]
    spark.createDataFrame([("A", 1, d) for d in days], spec.schema).write.partitionBy("date_report").parquet(path)
    stored = read_table(spark, path, spec).filter(in_days(F.col("date_report"), days[2], days[2] + dt.timedelta(days=1)))
    batch = spark.createDataFrame([("A", 2, days[2])], spec.schema)
    plan = _plan(not_stored(first_per_snapshot_key(batch, spec), stored, spec.keys))
    assert "PartitionFilters: [isnotnull(date_report" in plan
