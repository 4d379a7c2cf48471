"""Table loading, declared schemas and the shared work folder."""

from __future__ import annotations

import os

import pytest

from dukaflow.session import new_run_dir, shared_dir
from dukaflow.sources.schemas import SOURCE_SCHEMAS
from dukaflow.sources.tables import Tables, as_tables


def test_tables_read_with_declared_schemas(spark, sf001):
    t = as_tables(spark, sf001)
    for name, ddl in SOURCE_SCHEMAS.items():
        assert t[name].schema == spark.createDataFrame([], ddl).schema
    assert as_tables(spark, t) is t
    assert t.source_path("product").endswith(os.path.join("sf0.01", "product.parquet"))


def test_missing_in_memory_table_is_empty(spark):
    t = Tables(spark, frames={})
    assert t["sale_order"].count() == 0
    with pytest.raises(KeyError):
        t["no_such_table"]
    with pytest.raises(ValueError):
        t.source_path("sale_order")


def test_shared_dir_is_the_session_checkpoint_dir(spark):
    folder = shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    run = new_run_dir(spark, "x")
    assert run.startswith(folder + "/x-") and not os.path.exists(run)
