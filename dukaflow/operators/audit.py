"""Field-level change history from the audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dukaflow.operators.lookups import editors
from dukaflow.sources.tables import Tables


def audit_rows(audit: DataFrame, condition: Column | None = None) -> DataFrame:
    """Audit rows meeting ``condition``, each once: the feed re-sends some rows identically."""
    rows = audit if condition is None else audit.filter(condition)
    return rows.dropDuplicates(["id"])


def with_editor(rows: DataFrame, t: Tables) -> DataFrame:
    """Add ``changed_by``, the name of the partner whose login made the change."""
    return rows.join(editors(t), "user_id", "left")


def audit_trail(t: Tables, since: Column, model: str | None = None, field: str | None = None) -> DataFrame:
    """Changes written at or after ``since``, optionally of one model and one field."""
    cond = F.col("write_date") >= since
    if model is not None:
        cond = cond & (F.col("model") == model)
    if field is not None:
        cond = cond & (F.col("field") == field)
    return with_editor(audit_rows(t["audit_line"], cond), t)
