"""Sketch-based approximations for very large transaction volumes.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  which merges fixed-size registers map-side, so a distinct count costs
  one small partial state per task instead of a shuffle of all ids;
* heavy hitters come from Spark's frequent-items sketch, whose bounded
  candidate set is counted exactly in a second pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.config import COLLECTION_TYPES, TRANSACTION_DATE_COLUMN
from onboardkit.functions.dates import parse_date_text


def distinct_users_approx(tables: dict, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct non-NULL user ids per extract (HyperLogLog++)."""
    parts = [df.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_est"))
             .select(F.lit(name).alias("dataset"), "n_users_est")
             for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def daily_active_users_approx(transactions_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per transaction date: exact rows and estimated distinct active users."""
    dated = transactions_raw.select(
        parse_date_text(TRANSACTION_DATE_COLUMN).alias("activity_date"), "user_id")
    return dated.where(F.col("activity_date").isNotNull()).groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est"))


def heavy_hitters_approx(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows, with their row counts.

    Two passes, no full shuffle of the id column.  A frequent-items sketch
    with a few hundred counters never misses an id above its support, so half
    of ``share`` as support is safe; its candidates, at most a few hundred,
    are then counted exactly.
    """
    ids = transactions.where(F.col("user_id").isNotNull()).select("user_id")
    n = transactions.agg(F.count(F.lit(1))).scalar()
    candidates = ids.freqItems(["user_id"], share / 2) \
        .select(F.explode("user_id_freqItems").alias("user_id")).distinct()
    counted = ids.join(F.broadcast(candidates), "user_id", "left_semi") \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows_est"))
    return counted.where(F.col("n_rows_est") >= F.lit(share) * n)


def daily_activity(transactions_raw: DataFrame, collection_types=COLLECTION_TYPES) -> DataFrame:
    """Exact daily counters: rows, distinct active users and collections per date."""
    dated = transactions_raw.select(
        parse_date_text(TRANSACTION_DATE_COLUMN).alias("activity_date"), "user_id", "type")
    return dated.where(F.col("activity_date").isNotNull()).groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.coalesce(F.col("type").isin(*collection_types), F.lit(False)))
        .alias("collections"))
