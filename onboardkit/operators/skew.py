"""Joins that stay balanced when a few keys hold much of a table.

A seller can hold a tenth of all transactions.  A plain join sends them to one
task; here the rows of the largest keys are dealt over many tasks, and the
matching rows of the other table are repeated for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key above which they are dealt over several tasks.
ROWS_PER_PIECE = 10_000
#: Keys that can be dealt; any other key holds less than this fraction of all rows.
LARGEST_KEYS = 10_000
#: Tasks over which rows without a key are dealt in an outer join.
NULL_PIECES = 1024


def join_spread(rows: DataFrame, other: DataFrame, key: str = "user_id", how: str = "inner",
                condition=None, rows_per_piece: int = ROWS_PER_PIECE,
                largest_keys: int = LARGEST_KEYS, counted: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with ``other`` on ``key``, dealing the largest keys of ``rows`` over tasks.

    ``how`` is ``inner`` or ``left``.  ``condition`` may restrict the match further.
    Every row meets exactly the rows that a plain join gives it.  The largest keys are
    few by construction, so they are sent to every task; counting them reads only
    the key column, with partial sums before the shuffle.  Where the counts are known
    already, pass them as ``counted``: the key and ``n``, its rows.
    """
    if counted is None:
        counted = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    large = (counted.select(key, F.col("n").alias("_held")).where(F.col("_held") > rows_per_piece).orderBy(F.desc("_held"), key).limit(largest_keys)
             .select(F.col(key).alias("_key"), F.ceil(F.col("_held") / rows_per_piece).alias("_pieces")))
    number = F.monotonically_increasing_id()
    piece = F.when(F.col(key).isNull(), number % NULL_PIECES).otherwise(
        F.coalesce(number % F.col("_pieces"), F.lit(0)))
    dealt = rows.join(F.broadcast(large), F.col(key) == F.col("_key"), "left") \
        .withColumn("_piece", piece).drop("_key", "_pieces").alias("dealt")
    pieces = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_pieces", F.lit(1)) - 1)
    repeated = other.join(F.broadcast(large), F.col(key) == F.col("_key"), "left") \
        .withColumn("_piece", F.explode(pieces)).drop("_key", "_pieces") \
        .withColumnRenamed(key, "_other_key").withColumnRenamed("_piece", "_other_piece")
    match = (F.col(f"dealt.{key}") == F.col("_other_key")) & (F.col("_piece") == F.col("_other_piece"))
    if condition is not None:
        match = match & condition
    return dealt.join(repeated, match, how).drop("_piece", "_other_key", "_other_piece")
