"""Display labels for segment codes and habit values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from onboardkit.config import HABIT_LABEL_NO, HABIT_LABEL_YES, SEGMENT_LABELS


def segment_label(col: Column | str = "segment", labels: dict | None = None) -> Column:
    """'Individuals' for 1, 'Sellers' for 2, NULL for any other code."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in (labels or SEGMENT_LABELS).items():
        expr = (F.when(c == code, F.lit(label)) if expr is None
                else expr.when(c == code, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def habit_label(col: Column | str = "habito_calc") -> Column:
    """Pie label taken from the habit value itself."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == 1, F.lit(HABIT_LABEL_YES)).when(c == 0, F.lit(HABIT_LABEL_NO))
