"""An audit of the references between the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukaflow.sources.tables import as_tables

#: For each source table, its reference columns and the table whose id each must match.
REFERENCES = {
    "product": {"categ_id": "product_category"},
    "product_category": {"parent_id": "product_category"},
    "res_partner": {"associate_id": "res_partner"},
    "sale_order": {"partner_id": "res_partner", "customer_id": "res_partner", "associate_id": "res_partner"},
    "sale_order_line": {"product_id": "product", "order_id": "sale_order"},
    "requisition_line": {"product_id": "product"},
    "purchase_line": {"product_id": "product", "supplier_id": "res_partner"},
    "stock_move": {"product_id": "product", "sale_id": "sale_order", "purchase_line_id": "purchase_line"},
    "invoice_line": {"product_id": "product", "partner_id": "res_partner"},
    "return_line": {"product_id": "product", "partner_id": "res_partner"},
    "pricelist_item": {"product_id": "product"},
}
#: Tables whose feed sends some rows twice.
SENT_TWICE = ("stock_move",)


def dangling_references(spark: SparkSession, source) -> DataFrame:
    """Missing and dangling references per reference column; reports silently drop such rows.

    Each table is read once: its reference columns become rows, which are
    counted per value before they are looked up. So the lookup meets every
    value once, however many rows share it.
    """
    t = as_tables(spark, source)
    counted = []
    for table, columns in REFERENCES.items():
        rows = t[table].select("id", *[c for c in columns if c != "id"])
        if table in SENT_TWICE:
            rows = rows.dropDuplicates(["id"])
        unpivoted = F.inline(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("source"), F.lit(target).alias("target"), F.col(c).alias("value"))
            for c, target in columns.items()
        ]))
        counted.append(rows.select(unpivoted).groupBy("source", "target", "value").agg(F.count("*").alias("n")))
    # a row of nothing per reference, so that an empty table is reported too
    listed = [(f"{table}.{c}", target, None, 0) for table, columns in REFERENCES.items() for c, target in columns.items()]
    counted.append(spark.createDataFrame(listed, "source string, target string, value bigint, n bigint"))
    targets = sorted({target for columns in REFERENCES.values() for target in columns.values()})
    ids = [t[name].select(F.lit(name).alias("target"), F.col("id").alias("value"), F.lit(True).alias("found")) for name in targets]
    values = reduce(DataFrame.unionByName, counted).join(reduce(DataFrame.unionByName, ids), ["target", "value"], "left")
    missing, dangling = F.col("value").isNull(), F.col("value").isNotNull() & F.col("found").isNull()
    return values.groupBy("source", "target").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(missing, F.col("n")).otherwise(F.lit(0))).alias("missing"),
        F.sum(F.when(dangling, F.col("n")).otherwise(F.lit(0))).alias("dangling"),
        F.count_if(dangling).alias("dangling_ids"),
    )
