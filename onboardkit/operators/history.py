"""The per-user metrics of every past day in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardkit.config import MetricsConfig
from onboardkit.functions.dates import utc_date
from onboardkit.operators.habit import (
    habit_flag, partial_column, segments_and_measures, user_day_activity, user_segment_partials, with_day_offset,
)
from onboardkit.operators.incremental import user_attributes
from onboardkit.operators.prepare import type_transactions
from onboardkit.schemas import METRICS_VALUE_COLUMNS


def metrics_history(onboarding_raw: DataFrame, transactions_raw: DataFrame,
                    config: MetricsConfig | None = None) -> DataFrame:
    """Each user's metrics with the dates from and until which they stood.

    A state on a date (UTC) rests on all transactions landed by its end.  Returns
    ``user_id, valid_from, valid_to`` (excluded, NULL for the current state) and the
    metrics' columns.  A user has no row for dates before their first landing, or
    on which NULL wins the segment vote.

    Transactions are first reduced to sums per user, segment and landing date.  Running
    totals over those dates then give every state in one pass, where a user has at
    most one row per segment and date, however many transactions.
    """
    cfg = config or MetricsConfig()
    rules = cfg.habit_rules
    attributes = user_attributes(onboarding_raw, cfg)
    typed = type_transactions(transactions_raw).withColumn("landed", utc_date("loaded_at"))
    daily = user_day_activity(typed, rules, keys=("user_id", "segment", "transaction_dt", "landed"))
    activity = with_day_offset(daily.join(attributes.select("user_id", "first_login_dt"), "user_id"))
    landed = user_segment_partials(activity, rules, cfg.window_start, cfg.window_end, keys=("user_id", "segment", "landed"))

    so_far = Window.partitionBy("user_id", "segment").orderBy("landed")
    totals = landed.select(
        "user_id", "segment", "landed", F.lead("landed").over(so_far).alias("until"),
        *[total.over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(name) for name, total in [
            ("segment_count", F.sum("segment_count")),
            *[(partial_column(i), (F.bit_or if rule.measure == "active_days" else F.sum)(partial_column(i)))
              for i, rule in enumerate(rules)]]])
    # A vote compares all segments of a user, so a segment's totals count on each of the user's dates until they change.
    dates = F.collect_set("landed").over(Window.partitionBy("user_id"))
    votes = totals.withColumn("dates", dates).withColumn("landed", F.explode(F.filter(
        "dates", lambda date: (date >= F.col("landed")) & F.coalesce(date < F.col("until"), F.lit(True)))))
    states = segments_and_measures(votes, rules, keys=("user_id", "landed")) \
        .select("user_id", "landed", "segment", F.when(F.col("segment").isNotNull(), habit_flag(rules)).alias("habito_calc"))

    in_time = Window.partitionBy("user_id").orderBy("landed")
    state = F.struct("segment", "habito_calc")
    changes = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("same"))
    runs = changes.withColumn("valid_to", F.lead("landed").over(in_time)).where(F.col("segment").isNotNull())
    return runs.join(attributes, "user_id").select(
        "user_id", F.col("landed").alias("valid_from"), "valid_to", *METRICS_VALUE_COLUMNS)
