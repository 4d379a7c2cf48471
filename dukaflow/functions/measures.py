"""Unit conversion, rounding and the status rules shared by the reports.

Quantities stay exact decimals until the last step; ``F.round`` on a decimal
rounds half away from zero, which is what the sheets show. Results are cast to
double only when a report's columns are selected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_qty(qty="product_qty", factor="uom_factor") -> Column:
    """Quantity in the product's base unit: ``qty / factor``; null for a 0 or null factor."""
    return F.try_divide(col_(qty), col_(factor))


def base_price(price="price_unit", factor="uom_factor") -> Column:
    """Price per base unit: ``price * factor``."""
    return col_(price) * col_(factor)


def rounded(c, places: int) -> Column:
    """Round half away from zero (decimal rounding)."""
    return F.round(col_(c), places)


def dbl(c) -> Column:
    return col_(c).cast("double")


# Texts of the five purchase statuses and four receipt statuses shown on the sheets.
PURCHASED = "purchased"
LESS_PURCHASED = "less purchased"
MORE_PURCHASED = "more purchased"
PURCHASE_NOT_REQUIRED = "purchase not required"
NOT_PURCHASED = "not purchased"

RECEIVED = "received"
LESS_RECEIVED = "less received"
MORE_RECEIVED = "more received"
NOT_RECEIVED = "not received"

# Stock band texts against a reorder rule's minimum and maximum.
OVER_MAX = "Over Max"
WITHIN_MIN_MAX = "Within Min/Max"
UNDER_MIN = "Under Min"


def purchase_status(bought, to_buy, qoh, requested) -> Column:
    """Requested against purchased.

    With something bought and an amount to buy, the sign of
    ``round(bought - to_buy, 2)`` decides; otherwise nulls count as 0 and it
    is 'purchase not required' when that difference is at most 0 and the
    stock covers the request, else 'not purchased'.
    """
    asked = col_(to_buy).isNotNull()
    bought = F.coalesce(col_(bought), F.lit(0))
    to_buy = F.coalesce(col_(to_buy), F.lit(0))
    qoh = F.coalesce(col_(qoh), F.lit(0))
    requested = F.coalesce(col_(requested), F.lit(0))
    diff = F.round(bought - to_buy, 2)
    return (
        F.when(asked & (bought > 0) & (diff == 0), F.lit(PURCHASED))
        .when(asked & (bought > 0) & (diff < 0), F.lit(LESS_PURCHASED))
        .when(asked & (bought > 0), F.lit(MORE_PURCHASED))
        .when((diff <= 0) & (qoh >= requested), F.lit(PURCHASE_NOT_REQUIRED))
        .otherwise(F.lit(NOT_PURCHASED))
    )


def receipt_status(received, bought) -> Column:
    """Sign of ``round(received - bought, 2)``; nothing received gives 'not received'."""
    received, bought = col_(received), col_(bought)
    diff = F.round(received - F.coalesce(bought, F.lit(0)), 2)
    return (
        F.when(received.isNull(), F.lit(NOT_RECEIVED))
        .when(diff == 0, F.lit(RECEIVED))
        .when(diff < 0, F.lit(LESS_RECEIVED))
        .otherwise(F.lit(MORE_RECEIVED))
    )


def cover_days(qoh, sales, divisor: int = 26) -> Column:
    """Days of cover ``round(qoh * divisor / sales, 2)``; null without sales."""
    return F.round(F.try_divide(col_(qoh) * F.lit(divisor), col_(sales)), 2)


def stock_band(qoh, lo, hi) -> Column:
    """Where stock sits against a min/max rule; null when a bound or the stock is null."""
    qoh, lo, hi = col_(qoh), col_(lo), col_(hi)
    return (
        F.when(qoh >= hi, F.lit(OVER_MAX))
        .when((qoh >= lo) & (qoh < hi), F.lit(WITHIN_MIN_MAX))
        .when(qoh < lo, F.lit(UNDER_MIN))
    )


def ref_record_id(ref) -> Column:
    """The id in a ``"model,id"`` reference: text after the first comma as a whole integer.

    Blanks around the number are allowed; anything else (no comma, junk,
    null, a number beyond 64 bits) gives null. The model part is not checked.
    """
    ref = col_(ref)
    comma = F.instr(ref, ",")
    tail = F.trim(F.substr(ref, comma + 1))
    return F.when((comma > 0) & tail.rlike(r"^[+-]?[0-9]+$"), tail.try_cast("bigint"))
