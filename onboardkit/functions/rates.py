"""Rates and the shared outcome aggregate (KPI block)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_NAMES = (
    "total_users", "activated_users", "setup_users", "habit_users", "drop_users",
    "activation_rate", "setup_rate", "habit_rate", "drop_rate",
)

# Outcome counts: output column -> metrics-table flag.
_COUNTS = (
    ("activated_users", "activacion"),
    ("setup_users", "setup"),
    ("habit_users", "habito_calc"),
    ("drop_users", "drop"),
)
_RATES = (
    ("activation_rate", "activated_users"),
    ("setup_rate", "setup_users"),
    ("habit_rate", "habit_users"),
    ("drop_rate", "drop_users"),
)


def rate_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded percentage: divide first, then multiply by 100; NULL on 0."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0)


def sum_as_long(col: Column | str) -> Column:
    """Sum of a 0/1 flag as BIGINT with NULL counted as 0 (also for all-NULL groups)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c.cast("bigint")), F.lit(0).cast("bigint"))


def kpi_aggregates() -> list[Column]:
    """Aggregate expressions: row count and the four outcome sums."""
    return [F.count(F.lit(1)).alias("total_users")] + [
        sum_as_long(flag).alias(name) for name, flag in _COUNTS]


def kpi_rates() -> dict[str, Column]:
    """Rate columns over the aggregated counts."""
    return {rate: rate_pct(count, "total_users") for rate, count in _RATES}


def kpi_columns(keys=()) -> list[str]:
    """Output column order of a KPI report grouped by ``keys``."""
    return list(keys) + list(KPI_NAMES)
