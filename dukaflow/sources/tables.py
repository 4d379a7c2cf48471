"""Access to the source tables of one ERP extract.

A :class:`Tables` object maps a table name to a lazy DataFrame read with the
declared schema. Reports take either a ``Tables`` object or the path of a
folder holding one ``<name>.parquet`` per table, so the same function runs on
a production extract, a test folder or DataFrames built in memory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dukaflow.sources.schemas import SOURCE_SCHEMAS


class Tables(Mapping):
    """Lazy, schema-checked source tables.

    ``Tables(spark, path)`` reads ``{path}/{name}.parquet``. ``Tables(spark,
    frames={...})`` wraps DataFrames that already exist; a table missing from
    ``frames`` reads as an empty DataFrame of the declared schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SOURCE_SCHEMAS:
                raise KeyError(f"unknown source table {name!r}")
            schema = SOURCE_SCHEMAS[name]
            if self.path is None:
                frame = self.spark.createDataFrame([], schema)
            else:
                frame = self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
            self._frames[name] = frame
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def source_path(self, name: str) -> str:
        """Path of a table's files, for readers (such as streams) that need it."""
        if self.path is None:
            raise ValueError("these tables were built in memory and have no path")
        return f"{self.path}/{name}.parquet"


def as_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept a folder path or a ready :class:`Tables` object."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
