"""The 30-day usage habit.

A habit rule is data (``config.HabitRule``): Individuals need transactions
on 5 distinct days, Sellers 5 collection rows (types 8 and 9), within day
offsets 0..30 of their first login.

Transactions are first reduced to one row per (user, segment, date) with
map-side partial aggregation.  That bounds every later shuffle by the
number of active user-days instead of the number of transactions, and it
defuses hot keys: a seller holding a third of all rows still contributes at
most one row per day per segment after the reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onboardkit.config import (
    DEFAULT_HABIT_RULES, HABIT_WINDOW_END, HABIT_WINDOW_START, HabitRule,
)
from onboardkit.functions.dates import days_between


def qualifying_column(index: int) -> str:
    """Name of the per-day count of rows that rule ``index`` counts."""
    return f"qualifying_rows_{index}"


def measure_column(index: int) -> str:
    """Name of the per-user measure of rule ``index``."""
    return f"habit_measure_{index}"


def rule_row_filter(rule: HabitRule) -> Column:
    """Rows a rule counts: any row, or rows of the rule's types (NULL never)."""
    if rule.types is None:
        return F.lit(True)
    return F.coalesce(F.col("type").isin(*rule.types), F.lit(False))


def user_day_activity(transactions: DataFrame, rules=DEFAULT_HABIT_RULES,
                      keys=("user_id", "segment", "transaction_dt")) -> DataFrame:
    """Rows per (user, segment, date), plus rows each habit rule counts.

    ``transactions`` must have a parsed ``transaction_dt``.  NULL ids are
    dropped (they never match a user); NULL dates and segments are kept as
    their own groups because segment votes span all dates.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, rule in enumerate(rules):
        aggs.append(F.count_if(rule_row_filter(rule)).alias(qualifying_column(i)))
    return transactions.where(F.col("user_id").isNotNull()).groupBy(*keys).agg(*aggs)


def with_day_offset(df: DataFrame, login_col: str = "first_login_dt") -> DataFrame:
    """Add ``diff_days``: whole days from first login to the transaction date."""
    return df.withColumn("diff_days", days_between("transaction_dt", login_col))


def in_window(start: int = HABIT_WINDOW_START, end: int = HABIT_WINDOW_END) -> Column:
    """Day offset within [start, end], both inclusive; NULL offsets never match."""
    return F.col("diff_days").between(start, end)


def habit_measures(window_activity: DataFrame, rules=DEFAULT_HABIT_RULES,
                   key: str = "user_id") -> DataFrame:
    """Per user, each rule's measure over the (already windowed) daily rows."""
    aggs = []
    for i, rule in enumerate(rules):
        q = F.col(qualifying_column(i))
        if rule.measure == "active_days":
            m = F.count_distinct(F.when(q > 0, F.col("transaction_dt")))
        elif rule.measure == "rows":
            m = F.sum(q)
        else:
            raise ValueError(f"unknown habit measure {rule.measure!r}")
        aggs.append(F.coalesce(m.cast("bigint"), F.lit(0).cast("bigint")).alias(measure_column(i)))
    return window_activity.groupBy(key).agg(*aggs)


# Widest window whose active days fit a bigint day mask (bit 63 is the sign).
MASK_WINDOW_DAYS = 62


def fits_day_mask(start: int, end: int) -> bool:
    """Whether a window's day offsets can be kept as bits of one bigint."""
    return end - start + 1 <= MASK_WINDOW_DAYS


def partial_column(index: int) -> str:
    """Name of the mergeable part of rule ``index``'s measure."""
    return f"partial_measure_{index}"


def user_segment_partials(activity: DataFrame, rules=DEFAULT_HABIT_RULES,
                          start: int = HABIT_WINDOW_START,
                          end: int = HABIT_WINDOW_END,
                          keys=("user_id", "segment")) -> DataFrame:
    """Per (user, segment): rows (the segment vote) and each rule's window part.

    ``activity`` holds daily rows with ``diff_days``.  An ``active_days``
    rule keeps the window days with qualifying rows as bits of a day mask
    (bit ``d - start`` for offset ``d``), so masks of one user's segments
    combine with ``bit_or`` and the distinct day count is exact; a ``rows``
    rule keeps a plain sum.  The window must fit ``MASK_WINDOW_DAYS``.
    """
    if not fits_day_mask(start, end):
        raise ValueError(f"window {start}..{end} is wider than {MASK_WINDOW_DAYS} days")
    window = in_window(start, end)
    aggs = [F.sum("n_rows").alias("segment_count")]
    for i, rule in enumerate(rules):
        q = F.col(qualifying_column(i))
        if rule.measure == "active_days":
            bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(diff_days - {int(start)} AS INT))")
            aggs.append(F.bit_or(F.when(window & (q > 0), bit)).alias(partial_column(i)))
        elif rule.measure == "rows":
            aggs.append(F.sum(F.when(window, q)).alias(partial_column(i)))
        else:
            raise ValueError(f"unknown habit measure {rule.measure!r}")
    return activity.groupBy(*keys).agg(*aggs)


def merge_partials(parts: DataFrame, rules=DEFAULT_HABIT_RULES) -> DataFrame:
    """Add up partials of the same (user, segment) from separate sets of transactions."""
    aggs = [F.sum("segment_count").alias("segment_count")]
    for i, rule in enumerate(rules):
        merge = F.bit_or if rule.measure == "active_days" else F.sum
        aggs.append(merge(partial_column(i)).alias(partial_column(i)))
    return parts.groupBy("user_id", "segment").agg(*aggs)


def segments_and_measures(partials: DataFrame, rules=DEFAULT_HABIT_RULES, keys=("user_id",),
                          keep_parts: bool = False) -> DataFrame:
    """Per user: the winning segment (see ``winning_segment``) and each measure.

    One grouped pass over the (user, segment) partials gives both, so the
    segment vote and the habit measures share a single exchange.  More
    ``keys`` give a result for each of their values; ``keep_parts`` adds the
    user's partials, one per segment, as the array ``parts``.
    """
    key = F.struct((-F.col("segment_count")).alias("neg"),
                   F.col("segment").isNull().alias("nul"),
                   F.col("segment").alias("segment"))
    aggs = [F.min(key).alias("w")]
    for i, rule in enumerate(rules):
        part = F.col(partial_column(i))
        aggs.append((F.bit_or(part) if rule.measure == "active_days" else F.sum(part))
                    .alias(partial_column(i)))
    if keep_parts:
        aggs.append(F.collect_list(F.struct(*[c for c in partials.columns if c not in keys])).alias("parts"))
    per_user = partials.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("w.segment").alias("segment")] + ["parts"] * keep_parts
    for i, rule in enumerate(rules):
        part = F.col(partial_column(i))
        value = F.bit_count(part) if rule.measure == "active_days" else part
        cols.append(F.coalesce(value.cast("bigint"), F.lit(0).cast("bigint"))
                    .alias(measure_column(i)))
    return per_user.select(*cols)


def habit_flag(rules=DEFAULT_HABIT_RULES, segment_col: str = "segment",
               minimum: int | None = None) -> Column:
    """1 when the measure of the rule for the user's segment reaches its minimum.

    Measures must be non-NULL (0 when the user has no window rows); users
    of a segment without a rule get 0.
    """
    expr = None
    for i, rule in enumerate(rules):
        need = rule.minimum if minimum is None else minimum
        cond = (F.col(segment_col) == rule.segment) & (F.col(measure_column(i)) >= need)
        expr = F.when(cond, F.lit(1)) if expr is None else expr.when(cond, F.lit(1))
    return expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)


def rule_measure(rules=DEFAULT_HABIT_RULES, segment_col: str = "segment") -> Column:
    """The measure that applies to the user's segment (NULL when no rule does)."""
    expr = None
    for i, rule in enumerate(rules):
        cond = F.col(segment_col) == rule.segment
        val = F.col(measure_column(i))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None).cast("bigint")


def fill_measures(df: DataFrame, rules=DEFAULT_HABIT_RULES) -> DataFrame:
    """Measures of users without window rows become 0."""
    return df.fillna(0, subset=[measure_column(i) for i in range(len(rules))])
