"""Streaming versions of the daily jobs, fed by files appended to a table's folder.

Each job reads one table as a stream of Parquet files with its declared
schema, joins the other tables as static DataFrames and keeps its progress
in a checkpoint folder, so a job stopped and started again resumes where it
left off. Sinks are idempotent by key: a micro-batch that Spark replays after
a failure, or a file that lands twice, stores nothing twice.

Each job runs with ``trigger(availableNow=True)``: it processes every file
present, stops, and returns its sink as a batch DataFrame; run it again (with
the same ``root``) to take up newly landed files. ``feed`` is the folder (or
glob) where the table's files land; by default it is the table's own file in
the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.operators import stock
from dukaflow.operators.lookups import editors
from dukaflow.operators.skew import salted_join
from dukaflow.operators.stock import LOCATION_STOCK_ALL
from dukaflow.plans import logistics, pricing, sales, snapshots
from dukaflow.session import new_run_dir
from dukaflow.sources.schemas import SOURCE_SCHEMAS
from dukaflow.sources.snapshots import SnapshotSpec, ensure_table, insert_if_absent, read_table, table_path
from dukaflow.sources.tables import Tables, as_tables

PRICE_CHANGE_FEED = SnapshotSpec(
    "price_change_feed",
    ("change_id",),
    "change_id bigint, date_changed timestamp_ntz, product_name string, old_price string, "
    "new_price string, changed_by string, day date",
    partition="day",
)
STOCK_BALANCE = SnapshotSpec(
    "stock_balance",
    ("product_id", "batch_id"),
    "product_id bigint, inflow decimal(38,18), outflow decimal(38,18), batch_id bigint",
    partition=None,
)
BACKLOG_COUNT = SnapshotSpec(
    "delivery_backlog_count", ("batch_id",), "backlog bigint, batch_id bigint", partition=None
)
BACKLOG_ALERT = SnapshotSpec(
    "delivery_backlog_alert",
    ("alert",),
    "alert string, backlog bigint, threshold bigint, batch_id bigint",
    partition=None,
)


def table_stream(
    spark: SparkSession, t: Tables, name: str, feed: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A table read as a stream of appended Parquet files, with its declared schema.

    ``files_per_batch`` bounds a micro-batch, so that a first run over a long
    history goes in steps.
    """
    if feed is None:
        folder, _, file_name = t.source_path(name).rpartition("/")
        feed = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def _paths(spark: SparkSession, root: str | None, label: str) -> tuple[str, str]:
    root = root or new_run_dir(spark, label)
    return root, f"{root}/_progress"


def _run(stream_writer, progress: str) -> None:
    query = stream_writer.option("checkpointLocation", progress).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- confirmed order lines


def confirmed_order_lines_stream(
    spark: SparkSession, source, root: str | None = None, feed: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the confirmed-order-lines snapshot current as order lines arrive and orders are confirmed.

    Order lines are entered before their order is confirmed, so arriving lines
    are first kept as they are. Each run, also one without new files, then
    matches the lines that are not in the snapshot yet with their order,
    product, agent (with a route) and customer. The snapshot is keyed by line
    id alone, so a file landing twice, a restart or an order moved to another
    day stores no line twice.
    """
    t = as_tables(spark, source)
    root, progress = _paths(spark, root, "confirmed-lines-stream")
    spec = snapshots.CONFIRMED_SALE_ORDER
    target, arrived = table_path(root, spec), f"{root}/arrived_order_lines"
    lines = table_stream(spark, t, "sale_order_line", feed, files_per_batch)
    _run(lines.writeStream.format("parquet").option("path", arrived), progress)
    ensure_table(spark, target, spec)
    stored = read_table(spark, target, spec).select(F.col("sol_id").alias("id"))
    waiting = spark.read.schema(SOURCE_SCHEMAS["sale_order_line"]).parquet(arrived).join(stored, "id", "left_anti")
    rows = sales.confirmed_order_lines_from(t["sale_order"], t, lines=waiting)
    insert_if_absent(spark, rows, target, spec)
    return read_table(spark, target, spec)


# ---------------------------------------------------------------- stock balance


def stock_on_hand_stream(
    spark: SparkSession,
    source,
    locations=LOCATION_STOCK_ALL,
    root: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running stock balance per product from the stock-move feed.

    Moves are de-duplicated by id in the stream's state (a re-sent move counts
    once, however late), then summed per product. Each micro-batch appends
    the new totals of the products it touched to a balance table, tagged with
    the batch id; the current balance of a product is its latest row.
    """
    t = as_tables(spark, source)
    root, progress = _paths(spark, root, "stock-stream")
    target = table_path(root, STOCK_BALANCE)
    moves = table_stream(spark, t, "stock_move", feed, files_per_batch)
    totals = (
        stock.counted_moves(moves, locations)
        .groupBy("product_id")
        .agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.select(
            "product_id",
            F.col("inflow").cast("decimal(38,18)").alias("inflow"),
            F.col("outflow").cast("decimal(38,18)").alias("outflow"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        this_batch = F.col("batch_id") == F.lit(batch_id)
        insert_if_absent(batch.sparkSession, tagged, target, STOCK_BALANCE, checkpoint=False, stored_filter=this_batch)

    _run(totals.writeStream.outputMode("update").foreachBatch(store), progress)
    return current_stock_balance(spark, target)


def current_stock_balance(spark: SparkSession, path: str) -> DataFrame:
    """``product_id, qoh`` from a balance table: each product's latest totals."""
    rows = read_table(spark, path, STOCK_BALANCE)
    latest = rows.groupBy("product_id").agg(F.max(F.struct("batch_id", "inflow", "outflow")).alias("_last"))
    return latest.select(
        "product_id",
        F.round(F.col("_last.inflow") - F.col("_last.outflow"), 1).cast("double").alias("qoh"),
    )


# ---------------------------------------------------------------- delivery backlog


def delivery_backlog_stream(
    spark: SparkSession,
    source,
    threshold: int = logistics.DEFAULT_BACKLOG_THRESHOLD,
    root: str | None = None,
    feed: str | None = None,
    files_per_batch: int | None = None,
    salt_buckets: int | None = None,
) -> DataFrame:
    """Watch the delivery-sync feed; raise the backlog alert once when it passes the threshold.

    Lines are de-duplicated by id in the stream's state and counted. Each
    micro-batch records the running count; the first batch whose count is
    above the threshold also writes the alert. The result is the alert row
    for the final count, or no row. ``salt_buckets`` salts the order lookup
    when single orders are large; it repeats the order table that many times
    per micro-batch, so it is off by default.
    """
    t = as_tables(spark, source)
    limit = logistics.effective_threshold(threshold)
    root, progress = _paths(spark, root, "backlog-stream")
    counts, alerts = table_path(root, BACKLOG_COUNT), table_path(root, BACKLOG_ALERT)
    lines = table_stream(spark, t, "sale_order_line", feed, files_per_batch)
    pending = logistics.unprocessed_deliveries_of(lines, t, salt_buckets).dropDuplicates(["line_id"])
    running = pending.agg(F.count(F.lit(1)).alias("backlog"))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        now = batch.select("backlog", F.lit(batch_id).cast("bigint").alias("batch_id")).persist()
        this_batch = F.col("batch_id") == F.lit(batch_id)
        insert_if_absent(session, now, counts, BACKLOG_COUNT, checkpoint=False, stored_filter=this_batch)
        raised = now.filter(F.col("backlog") > F.lit(limit)).select(
            F.lit("backlog").alias("alert"), "backlog", F.lit(limit).cast("bigint").alias("threshold"), "batch_id"
        )
        insert_if_absent(session, raised, alerts, BACKLOG_ALERT, checkpoint=False)
        now.unpersist()

    _run(running.writeStream.outputMode("complete").foreachBatch(store), progress)
    final = read_table(spark, counts, BACKLOG_COUNT).agg(F.max(F.struct("batch_id", "backlog")).alias("_last"))
    return final.select(F.col("_last.backlog").alias("backlog")).filter(F.col("backlog") > F.lit(limit)).select(
        "backlog", F.lit(limit).cast("bigint").alias("threshold")
    )


def backlog_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert raised by :func:`delivery_backlog_stream` under ``root``, if any."""
    return read_table(spark, table_path(root, BACKLOG_ALERT), BACKLOG_ALERT)


# ---------------------------------------------------------------- price changes


def price_change_stream(
    spark: SparkSession,
    source,
    root: str | None = None,
    feed: str | None = None,
    salt_buckets: int = 8,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Feed of list-price changes from the audit stream, one row per audit row id.

    The feed table is partitioned by the day of the change; a replayed
    micro-batch is compared only with the days it holds. One editor may make
    most of the changes, so the editor lookup is salted.
    """
    t = as_tables(spark, source)
    root, progress = _paths(spark, root, "price-change-stream")
    target = table_path(root, PRICE_CHANGE_FEED)
    audit = (
        table_stream(spark, t, "audit_line", feed, files_per_batch)
        .filter((F.col("model") == pricing.PRODUCT_TEMPLATE) & (F.col("field") == pricing.LIST_PRICE_FIELD))
        .dropDuplicates(["id"])
    )
    rows = salted_join(audit, editors(t), "user_id", "left", salt_buckets).select(
        F.col("id").alias("change_id"),
        F.col("write_date").alias("date_changed"),
        F.col("record_name").alias("product_name"),
        F.col("old_value").alias("old_price"),
        F.col("new_value").alias("new_price"),
        "changed_by",
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", F.to_date("date_changed"))
        days = [r.day for r in dated.select("day").distinct().collect()]
        if days:
            same_days = F.col("day").isin(days)
            insert_if_absent(batch.sparkSession, dated, target, PRICE_CHANGE_FEED, checkpoint=False, stored_filter=same_days)

    _run(rows.writeStream.foreachBatch(store), progress)
    return read_table(spark, target, PRICE_CHANGE_FEED).drop("day")
