"""Ordered labels, month labels and status expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stockout risk classes, most urgent first.  'None' is a label, not a NULL.
RISK_ORDER = ("High", "Medium", "Low", "None")
# Replenishment priorities, most urgent first.
PRIORITY_ORDER = ("High", "Medium", "Low", "Low-Rotation", "None")
# Alert severities, most urgent first.
SEVERITY_ORDER = ("CRITICAL", "WARNING", "INFO")
# Forecast coverage statuses, worst first.
COVERAGE_ORDER = ("Out of Stock", "Insufficient", "OK")


def rank_of(col: Column | str, labels: tuple[str, ...]) -> Column:
    """Position of a label in `labels` (0-based); unknown labels sort last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(len(labels))
    for i, label in reversed(list(enumerate(labels))):
        expr = F.when(c == label, F.lit(i)).otherwise(expr)
    return expr


def month_period(col: Column | str) -> Column:
    """English month name and year, such as 'March 2024'."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "MMMM yyyy")


def stock_status(current: Column | str = "current_stock", minimum: Column | str = "minimum_stock") -> Column:
    """'Below minimum' at or under the minimum, 'Near minimum' up to 1.5 times it, else 'Adequate'."""
    cur = F.col(current) if isinstance(current, str) else current
    low = F.col(minimum) if isinstance(minimum, str) else minimum
    return (F.when(cur <= low, "Below minimum")
            .when(cur <= low * F.lit(1.5), "Near minimum")
            .otherwise("Adequate"))


def sku_order(col: str = "sku") -> Column:
    """Ascending text order with missing codes last."""
    return F.col(col).asc_nulls_last()
