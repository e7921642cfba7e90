"""Test statistics for experiment reads.

The statistics are built-in expressions over aggregated counts.  The
normal tail needs ``erfc``, which Spark SQL lacks, so it is a vectorised
pandas UDF; it only ever runs on the handful of aggregated report rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.DoubleType())
def _erfc(x: pd.Series) -> pd.Series:
    return x.map(lambda v: None if v is None or pd.isna(v) else math.erfc(v)).astype("float64")


def chi_square_1df_pvalue(stat: Column | str) -> Column:
    """Upper tail probability of a chi-square(1) variable: erfc(sqrt(x / 2))."""
    c = F.col(stat) if isinstance(stat, str) else stat
    return F.when(c.isNotNull(), _erfc(F.sqrt(c / F.lit(2.0))))


def normal_two_sided_pvalue(z: Column | str) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    c = F.col(z) if isinstance(z, str) else z
    return F.when(c.isNotNull(), _erfc(F.abs(c) / F.lit(math.sqrt(2.0))))


def pooled_two_proportion_z(x_c: Column, n_c: Column, x_t: Column, n_t: Column) -> Column:
    """Pooled two-proportion z statistic; NULL when the pooled share is 0 or 1."""
    x_c, n_c, x_t, n_t = (c.cast("double") for c in (x_c, n_c, x_t, n_t))
    p = (x_c + x_t) / (n_c + n_t)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))
    return F.when((p > 0) & (p < 1), (x_t / n_t - x_c / n_c) / se)


def minimum_detectable_effect_points(p: Column, n_c: Column, n_t: Column,
                                     z_alpha: float, z_power: float) -> Column:
    """Minimum detectable difference, in percentage points, for a baseline share p."""
    n_c, n_t = n_c.cast("double"), n_t.cast("double")
    return (F.lit(z_alpha + z_power)
            * F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / n_c + F.lit(1.0) / n_t))
            * F.lit(100.0))
