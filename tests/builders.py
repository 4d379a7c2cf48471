"""Build small source tables in memory for hand-computed cases.

Rows are dicts naming only the columns a case needs; every other column of
the declared schema is null. The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from dukaflow.sources.schemas import SOURCE_SCHEMAS
from dukaflow.sources.tables import Tables


def _schema(spark: SparkSession, name: str) -> T.StructType:
    return spark.createDataFrame([], SOURCE_SCHEMAS[name]).schema


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.ArrayType):
        return [_coerce(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.StructType):
        return tuple(_coerce(value.get(f.name), f.dataType) for f in dtype.fields)
    return value


def tables(spark: SparkSession, **rows_by_table) -> Tables:
    """A :class:`Tables` of in-memory frames; unnamed tables are empty."""
    frames = {}
    for name, rows in rows_by_table.items():
        schema = _schema(spark, name)
        data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, frames=frames)
