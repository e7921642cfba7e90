"""Column-level building blocks shared by the operators."""

from onboardkit.functions.dates import parse_date_text, parse_dates, days_between, week_start
from onboardkit.functions.arms import hash_arm, random_arm, arm_bucket
from onboardkit.functions.rates import rate_pct, sum_as_long, kpi_columns, KPI_NAMES
from onboardkit.functions.labels import segment_label, habit_label

__all__ = [
    "parse_date_text", "parse_dates", "days_between", "week_start",
    "hash_arm", "random_arm", "arm_bucket",
    "rate_pct", "sum_as_long", "kpi_columns", "KPI_NAMES",
    "segment_label", "habit_label",
]
