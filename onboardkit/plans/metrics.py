"""The per-user onboarding metrics table.

One row per onboarded user whose transactions give a segment:
``user_id, segment, ab_group, drop, activacion, setup, habito_calc``.

Plan shape (see ``build_user_metrics``):

1. onboarding: parse dates, one record per user (one shuffle, partial
   aggregation);
2. transactions: parse dates, reduce to (user, segment, date) counts
   (one shuffle, partial aggregation -- this is what tames hot sellers);
3. join the two on ``user_id`` (the reduced side is shuffled once; the
   onboarding side is already partitioned by user);
4. segment vote and habit measures come from one grouped pass: per
   (user, segment) the vote count and the window part of each measure
   (active days as a day bitmask), then per user the winner and the
   combined measures.  The activity is therefore computed once; a window
   too wide for the mask falls back to separate vote and measure passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.config import MetricsConfig
from onboardkit.functions.arms import hash_arm
from onboardkit.operators.habit import (
    fill_measures, fits_day_mask, habit_flag, habit_measures, in_window, measure_column,
    segments_and_measures, user_day_activity, user_segment_partials, with_day_offset,
)
from onboardkit.operators.prepare import (
    dedupe_onboarding, drop_flag, type_onboarding, type_transactions, winning_segment,
)
from onboardkit.schemas import METRICS_COLUMNS
from onboardkit.session import require_checkpoint_dir


class MetricsParts:
    """The intermediate relations of the metrics build, for reuse by reports.

    ``onboarding`` is the deduplicated, typed onboarding table with
    ``ab_group``; ``activity`` the (user, segment, date) counts of onboarded
    users with their ``first_login_dt`` and ``diff_days``; ``segments`` the
    non-NULL winning segment per onboarded user; ``measures`` the per-user
    habit measures inside the window; ``metrics`` the final table.

    With ``materialize`` the deduplicated onboarding table and the daily
    activity are written once to the session's shared checkpoint folder
    (reliable ``checkpoint``) and read back.  Reports that use both the
    metrics and the activity then scan and shuffle the transaction log once
    instead of once per branch; the activity is a per-user-day reduction,
    much smaller than the log.
    """

    def __init__(self, onboarding_raw: DataFrame, transactions_raw: DataFrame,
                 config: MetricsConfig | None = None, arms: DataFrame | None = None,
                 materialize: bool = False):
        self.config = config or MetricsConfig()
        cfg = self.config
        ob = dedupe_onboarding(type_onboarding(onboarding_raw))
        if arms is None:
            ob = ob.withColumn("ab_group", hash_arm("user_id", cfg.control_share, cfg.arm_salt))
        else:
            ob = ob.join(arms.select("user_id", "ab_group"), "user_id", "left")
        if materialize:
            require_checkpoint_dir(ob.sparkSession)
            ob = ob.checkpoint(eager=True)
        self.onboarding = ob
        tx = type_transactions(transactions_raw)
        self.transactions = tx
        daily = user_day_activity(tx, cfg.habit_rules)
        self.activity = with_day_offset(
            daily.join(ob.select("user_id", "first_login_dt"), "user_id", "inner"))
        if materialize:
            self.activity = self.activity.checkpoint(eager=True)
        if fits_day_mask(cfg.window_start, cfg.window_end):
            per_user = segments_and_measures(
                user_segment_partials(self.activity, cfg.habit_rules,
                                      cfg.window_start, cfg.window_end),
                cfg.habit_rules)
            #: Measures of every user with transactions, with or without a segment.
            self.all_measures = per_user.select(
                "user_id", *[measure_column(i) for i in range(len(cfg.habit_rules))])
            per_user = per_user.where(F.col("segment").isNotNull())
            self.segments = per_user.select("user_id", "segment")
            self.measures = per_user.select(
                "user_id", *[measure_column(i) for i in range(len(cfg.habit_rules))])
            base = ob.join(per_user, "user_id", "inner")
        else:
            votes = self.activity.groupBy("user_id", "segment") \
                .agg(F.sum("n_rows").alias("segment_count"))
            self.segments = winning_segment(votes).where(F.col("segment").isNotNull()) \
                .select("user_id", "segment")
            self.measures = habit_measures(
                self.activity.where(in_window(cfg.window_start, cfg.window_end)),
                cfg.habit_rules)
            self.all_measures = self.measures
            base = ob.join(self.segments, "user_id", "inner") \
                .join(self.measures, "user_id", "left")
        self.enriched = fill_measures(base, cfg.habit_rules) \
            .withColumn("drop", drop_flag("return")) \
            .withColumn("habito_calc", habit_flag(cfg.habit_rules))
        self.metrics = self.enriched.select(*METRICS_COLUMNS)


def build_user_metrics(onboarding_raw: DataFrame, transactions_raw: DataFrame,
                       config: MetricsConfig | None = None,
                       arms: DataFrame | None = None) -> DataFrame:
    """The per-user metrics table from the raw onboarding and transaction extracts."""
    return MetricsParts(onboarding_raw, transactions_raw, config, arms).metrics
