"""Rows that cannot match a set of ids are dropped before a join."""

from dukaflow.llm import tables


def test_only_likely_ids_are_left(spark):
    rows = spark.range(-5_000, 15_000).selectExpr("id AS doc_id", "'x' AS text").union(spark.sql("SELECT NULL, 'x'"))
    ids = spark.range(-5_000, 15_000, 7).selectExpr("id AS doc_id")
    left = tables.likely_among(rows, ids.union(ids), "doc_id")
    assert left.columns == rows.columns
    found = [r.doc_id for r in left.collect()]
    wanted = set(range(-5_000, 15_000, 7))
    assert wanted <= set(found) and len(found) == len(set(found)) < len(wanted) + 20
    assert tables.likely_among(rows, ids.limit(0), "doc_id").count() == 0
