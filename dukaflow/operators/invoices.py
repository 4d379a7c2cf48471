"""The latest invoice line per product and invoice type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukaflow.operators.latest import latest_per_key
from dukaflow.sources.tables import Tables

BOOKED_STATES = ("open", "paid")
SUPPLIER_INVOICE = "in_invoice"
CUSTOMER_INVOICE = "out_invoice"
CUSTOMER_REFUND = "out_refund"


def sellable_products(t: Tables) -> DataFrame:
    """Products that are both active and saleable."""
    return t["product"].filter(F.col("active").eqNullSafe(True) & F.col("sale_ok").eqNullSafe(True))


def last_invoice_lines(t: Tables, types=(SUPPLIER_INVOICE, CUSTOMER_INVOICE), products: DataFrame | None = None) -> DataFrame:
    """Latest ``open`` or ``paid`` line per product and type, by the line's ``create_date``.

    A null creation time counts as the latest; ties go to the highest line id.
    ``products`` (default: active, saleable products) limits the products;
    only its ``id`` column is used.
    """
    products = sellable_products(t) if products is None else products
    lines = (
        t["invoice_line"]
        .filter(F.col("state").isin(*BOOKED_STATES) & F.col("type").isin(*types))
        .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .select("product_id", "type", "id", "create_date", "price_unit", "uom_factor", "uom_name", "date_invoice")
    )
    return latest_per_key(lines, ["product_id", "type"], "create_date", "id")
