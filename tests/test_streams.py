"""Streaming feeds: results equal the batch reports, across restarts and re-sent files."""

from __future__ import annotations

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dukaflow.plans import inventory, pricing, sales
from dukaflow.sources.tables import Tables
from dukaflow.streaming import feeds


def _split(source_file: str, feed: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files cut by id, returning their paths."""
    os.makedirs(feed, exist_ok=True)
    table = pq.read_table(source_file)
    paths = []
    for i in range(parts):
        mask = pc.equal(pc.bit_wise_and(table["id"], parts - 1), i)
        path = os.path.join(feed, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_confirmed_lines_stream_survives_restart_and_resent_file(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    staged = os.path.join(scratch, "staged")
    parts = _split(os.path.join(source, "sale_order_line.parquet"), staged, 2)
    os.makedirs(feed)
    shutil.copy(parts[0], feed)
    feeds.confirmed_order_lines_stream(spark, source, root=root, feed=feed)
    shutil.copy(parts[1], feed)
    shutil.copy(parts[0], os.path.join(feed, "part-0-again.parquet"))
    got = feeds.confirmed_order_lines_stream(spark, source, root=root, feed=feed)
    expected = sales.confirmed_order_lines_range(Tables(spark, source), "2017-01-01", "2019-01-01")
    assert got.count() == got.select("sol_id").distinct().count()
    assert _sorted(got) == _sorted(expected)


def test_confirmed_lines_stream_stores_lines_of_orders_confirmed_or_moved_later(spark, data_dir, scratch):
    source, root = os.path.join(data_dir, "sf0.01"), os.path.join(scratch, "sink")
    tables = Tables(spark, source)
    orders = tables["sale_order"]
    draft = orders.withColumn("state", F.when(F.col("id") % 2 == 0, "draft").otherwise(F.col("state")))
    moved = orders.withColumn("date_order", F.date_add("date_order", 1))

    def run(sale_order):
        now = Tables(spark, source, frames={"sale_order": sale_order})
        return feeds.confirmed_order_lines_stream(spark, now, root=root, files_per_batch=1)

    first = run(draft).count()
    every = run(orders)
    assert first < every.count()
    assert _sorted(every) == _sorted(sales.confirmed_order_lines_range(tables, "2017-01-01", "2019-01-01"))
    again = run(moved)
    assert again.count() == again.select("sol_id").distinct().count() == every.count()


def test_stock_stream_counts_resent_moves_once(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "sink")
    parts = _split(os.path.join(source, "stock_move.parquet"), os.path.join(scratch, "staged"), 4)
    os.makedirs(feed)
    for p in parts[:2]:
        shutil.copy(p, feed)
    feeds.stock_on_hand_stream(spark, source, root=root, feed=feed)
    for p in parts[2:]:
        shutil.copy(p, feed)
    shutil.copy(parts[0], os.path.join(feed, "resent.parquet"))
    got = feeds.stock_on_hand_stream(spark, source, root=root, feed=feed)
    assert _sorted(got) == _sorted(inventory.stock_on_hand(spark, source))


def test_price_change_stream_matches_the_audit_log(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    got = feeds.price_change_stream(spark, source, root=scratch)
    expected = pricing.price_changes(spark, source, d="2000-01-01").select(got.columns)
    assert _sorted(got) == _sorted(expected)
