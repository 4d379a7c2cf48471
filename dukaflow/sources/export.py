"""Spreadsheet exports: CSV with display labels, and timestamps as text.

Exports write Spark's usual folder of part files; nothing is gathered into a
single task. Spreadsheet programs re-format timestamps, so
:func:`timestamps_as_text` can render them as text behind an apostrophe.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labels that the column-name rule would not produce.
LABEL_OVERRIDES = {
    "qoh": "Qty On Hand",
    "so_id": "Order ID",
    "so_name": "Order",
    "so_state": "Order State",
    "sol_id": "Order Line ID",
    "sol_value": "Line Value",
    "po_id": "PO ID",
    "po_name": "PO",
    "qty_2_purchase": "Qty To Purchase",
    "avg_4_wk_sale": "Avg 4 Week Sale",
    "claim_origine": "Claim Origin",
    "uom_name": "Unit",
}



def display_label(column: str) -> str:
    """Display label of a column: an override, else words in title case."""
    if column in LABEL_OVERRIDES:
        return LABEL_OVERRIDES[column]
    return " ".join(w.upper() if w == "id" else w.capitalize() for w in column.split("_")).replace(" Id", " ID")


def labelled(df: DataFrame, labels: Mapping[str, str] | None = None) -> DataFrame:
    """The frame with its columns renamed to display labels."""
    labels = dict(labels or {})
    return df.toDF(*[labels.get(c, display_label(c)) for c in df.columns])


def write_csv(df: DataFrame, path: str, labels: Mapping[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header row of display labels.

    Quotes are escaped by doubling, lines end in CRLF and empty strings stay
    empty, as spreadsheet programs expect.
    """
    (
        labelled(df, labels)
        .write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("lineSep", "\r\n")
        .option("emptyValue", "")
        .csv(path)
    )


def timestamps_as_text(df: DataFrame) -> DataFrame:
    """Timestamp columns as ``'`` plus ``yyyy-MM-dd HH:mm:ss``; dates and nulls unchanged.

    A timestamp without zone keeps its local time whatever the session's time zone.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.concat(F.lit("'"), F.substring(F.col(field.name).cast("string"), 1, 19)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
