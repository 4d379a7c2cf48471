"""Snapshot loads: insert-if-absent, counts, reruns and range backfills."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dukaflow.plans import snapshots
from dukaflow.sources.export import display_label, timestamps_as_text, write_csv
from dukaflow.sources.snapshots import SnapshotSpec, insert_if_absent, read_table

# A made-up table of letters for the store's own tests.
SPEC = SnapshotSpec("letters", ("k",), "k string, v bigint, date_report date")


def test_spec_columns_keep_decimal_types_whole():
    spec = SnapshotSpec("t", ("a",), "a bigint, b decimal(38,18), c array<string>, d date")
    assert spec.columns == ["a", "b", "c", "d"]


def _batch(spark, rows):
    return spark.createDataFrame(rows, SPEC.schema)


def test_insert_if_absent_counts_and_rerun(spark, scratch):
    path = os.path.join(scratch, "letters")
    day = dt.date(2018, 3, 16)
    insert_if_absent(spark, _batch(spark, [("A", 1, day)]), path, SPEC)
    batch = _batch(spark, [("A", 2, day), ("B", 3, day), ("B", 1, day), ("C", 4, day)])
    first = insert_if_absent(spark, batch, path, SPEC).totals().first()
    assert (first.inserted, first.duplicates) == (2, 2)
    stored = {r.k: r.v for r in read_table(spark, path, SPEC).collect()}
    assert stored == {"A": 1, "B": 1, "C": 4}
    again = insert_if_absent(spark, batch, path, SPEC).totals().first()
    assert (again.inserted, again.duplicates) == (0, 4)


def test_null_keys_compare_equal(spark, scratch):
    path = os.path.join(scratch, "letters")
    day = dt.date(2018, 3, 16)
    batch = _batch(spark, [(None, 1, day), (None, 2, day)])
    assert insert_if_absent(spark, batch, path, SPEC).totals().first().inserted == 1
    assert insert_if_absent(spark, batch, path, SPEC).totals().first().inserted == 0


def test_daily_run_then_rerun_stores_nothing(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    first = {r.table_name: (r.inserted, r.duplicates) for r in snapshots.daily_snapshot_run(spark, source, root=scratch).collect()}
    assert len(first) == 7 and sum(i for i, _ in first.values()) > 0
    again = {r.table_name: (r.inserted, r.duplicates) for r in snapshots.daily_snapshot_run(spark, source, root=scratch).collect()}
    assert again == {name: (0, i + d) for name, (i, d) in first.items()}


def test_backfill_equals_its_days(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    start, end = dt.date(2018, 3, 15), dt.date(2018, 3, 18)
    ranged = snapshots.backfill_all_snapshots(spark, source, start, end, root=os.path.join(scratch, "range"))
    got = {(r.table_name, r.date_report): (r.inserted, r.duplicates) for r in ranged.collect()}
    expected = {}
    day = start
    while day < end:
        one = snapshots.daily_snapshot_run(spark, source, day, root=os.path.join(scratch, day.isoformat()))
        for r in one.collect():
            if r.inserted + r.duplicates:
                expected[(r.table_name, day)] = (r.inserted, r.duplicates)
        day += dt.timedelta(days=1)
    assert got == expected


def test_backfill_rejects_reversed_range(spark, data_dir):
    with pytest.raises(ValueError):
        snapshots.backfill_all_snapshots(spark, os.path.join(data_dir, "sf0.001"), "2018-03-19", "2018-03-16")


def test_csv_round_trip_with_labels(spark, scratch):
    df = spark.createDataFrame(
        [(1, 'say "hi"', dt.datetime(2018, 3, 16, 9, 5, 1)), (2, None, None)],
        "so_id bigint, product_name string, date_changed timestamp_ntz",
    )
    text = timestamps_as_text(df)
    assert text.first().date_changed == "'2018-03-16 09:05:01"
    out = os.path.join(scratch, "sheet")
    write_csv(text, out)
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    assert back.columns == [display_label(c) for c in df.columns] == ["Order ID", "Product Name", "Date Changed"]
    rows = sorted(back.collect(), key=lambda r: r[0])
    assert rows[0][1] == 'say "hi"' and rows[1][1] is None
    assert back.filter(F.col("Order ID") == "1").first()["Date Changed"] == "'2018-03-16 09:05:01"


def test_timestamps_as_text_keep_local_time(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2018-03-11 02:30:00.5' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert timestamps_as_text(df).first().t == "'2018-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
