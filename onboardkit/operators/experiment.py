"""Experiment (A/B) assignment and statistics.

Arms are a pure function of the user id (``functions.arms``), so any
filter or join above the assignment still pushes down and re-running the
job gives the same arms.  Statistics are computed from per-arm counts: one
aggregate pass over the metrics table, then closed-form expressions on a
handful of rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardkit.config import (
    CONTROL, CONTROL_SHARE, OUTCOMES, TREATMENT, Z_ALPHA_TWO_SIDED_5, Z_POWER_80,
)
from onboardkit.functions.arms import hash_arm, random_arm, uniform_draw
from onboardkit.functions.dates import week_start
from onboardkit.functions.rates import rate_pct, sum_as_long
from onboardkit.functions.stats import (
    chi_square_1df_pvalue, minimum_detectable_effect_points, pooled_two_proportion_z,
)
from onboardkit.operators.reports import kpi_report, with_segment_label

ARMS = (CONTROL, TREATMENT)


def onboarded_users(onboarding_raw: DataFrame) -> DataFrame:
    """Distinct non-NULL onboarding user ids."""
    return onboarding_raw.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def ab_assignment(onboarding_raw: DataFrame, control_share: float = CONTROL_SHARE) -> DataFrame:
    """Stable hash arm for every onboarded user, before any segment filter."""
    return onboarded_users(onboarding_raw) \
        .withColumn("ab_group", hash_arm("user_id", control_share))


def ab_random_assignment(onboarding_raw: DataFrame, control_share: float = CONTROL_SHARE,
                         seed: int = 42) -> DataFrame:
    """Seeded uniform-draw arm per onboarded user, independent of row order."""
    return onboarded_users(onboarding_raw) \
        .withColumn("ab_group", random_arm("user_id", control_share, seed))


def ab_distribution(assignment: DataFrame) -> DataFrame:
    """Users per arm."""
    return assignment.groupBy("ab_group").agg(F.count(F.lit(1)).alias("n_users"))


def _arm_counts(metrics: DataFrame, keys=()) -> DataFrame:
    """Per group of ``keys``: rows and outcome sums of each arm, one wide row."""
    aggs = []
    for arm in ARMS:
        is_arm = F.col("ab_group") == arm
        aggs.append(F.count_if(is_arm).alias(f"n_{arm}"))
        for name, flag in OUTCOMES:
            aggs.append(sum_as_long(F.when(is_arm, F.col(flag))).alias(f"x_{arm}_{name}"))
    grouped = metrics.groupBy(*keys) if keys else metrics
    return grouped.agg(*aggs)


def _per_metric(wide: DataFrame, keys=()) -> DataFrame:
    """Stack the wide per-arm counts into one row per outcome metric."""
    stack = ", ".join(
        f"'{name}', x_{CONTROL}_{name}, x_{TREATMENT}_{name}" for name, _ in OUTCOMES)
    return wide.selectExpr(
        *keys, f"n_{CONTROL} AS n_control", f"n_{TREATMENT} AS n_treatment",
        f"stack({len(OUTCOMES)}, {stack}) AS (metric, x_c, x_t)")


def significance(metrics: DataFrame, keys=(), z_critical: float = Z_ALPHA_TWO_SIDED_5) -> DataFrame:
    """Pooled two-proportion z-test per outcome (and per group of ``keys``).

    Rows only where both arms have users.
    """
    long = _per_metric(_arm_counts(metrics, keys), keys) \
        .where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    z = pooled_two_proportion_z(F.col("x_c"), F.col("n_control"), F.col("x_t"), F.col("n_treatment"))
    return long.select(
        *keys, "metric", "n_control", "n_treatment",
        rate_pct("x_c", "n_control").alias("control_rate"),
        rate_pct("x_t", "n_treatment").alias("treatment_rate"),
        (rate_pct("x_t", "n_treatment") - rate_pct("x_c", "n_control")).alias("diff"),
        z.alias("z")) \
        .withColumn("significant", F.when(F.col("z").isNotNull(),
                                          F.abs(F.col("z")) >= F.lit(z_critical)))


def ab_significance(metrics: DataFrame) -> DataFrame:
    """Overall z-test of each outcome between arms."""
    return significance(metrics)


def segment_ab_significance(metrics: DataFrame) -> DataFrame:
    """z-test of each outcome between arms within each labelled segment."""
    labelled = with_segment_label(metrics).where(F.col("segment_nombre").isNotNull())
    return significance(labelled, ("segment_nombre",))


def sample_ratio_mismatch(metrics: DataFrame, control_share: float = CONTROL_SHARE,
                          alpha: float = 0.001) -> DataFrame:
    """Chi-square goodness of fit of the arm sizes to the intended split."""
    counts = metrics.agg(F.count_if(F.col("ab_group") == CONTROL).alias("n_control"),
                         F.count_if(F.col("ab_group") == TREATMENT).alias("n_treatment"))
    n = (F.col("n_control") + F.col("n_treatment")).cast("double")
    e_c, e_t = n * control_share, n * (1.0 - control_share)
    chi = F.when(n > 0, F.pow(F.col("n_control") - e_c, 2) / e_c
                 + F.pow(F.col("n_treatment") - e_t, 2) / e_t)
    return counts.withColumn("chi_square", chi) \
        .withColumn("p_value", chi_square_1df_pvalue("chi_square")) \
        .withColumn("mismatch", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


def ab_balance_check(metrics: DataFrame) -> DataFrame:
    """Segment mix within each arm: users and share of the arm per segment code."""
    cells = metrics.groupBy("ab_group", "segment").agg(F.count(F.lit(1)).alias("n_users"))
    arm_total = F.sum("n_users").over(Window.partitionBy("ab_group"))
    return cells.withColumn("share_pct", rate_pct(F.col("n_users"), arm_total))


def ab_power_analysis(metrics: DataFrame, z_alpha: float = Z_ALPHA_TWO_SIDED_5,
                      z_power: float = Z_POWER_80) -> DataFrame:
    """Minimum detectable effect per outcome for the current arm sizes."""
    long = _per_metric(_arm_counts(metrics))
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    p = F.col("x_c").cast("double") / F.col("n_control")
    return long.select(
        "metric", "n_control", "n_treatment",
        F.when(both, rate_pct("x_c", "n_control")).alias("control_rate"),
        F.when(both, minimum_detectable_effect_points(
            p, F.col("n_control"), F.col("n_treatment"), z_alpha, z_power)).alias("mde_points"))


def metrics_by_login_week(enriched: DataFrame, with_arm: bool = True) -> DataFrame:
    """KPI block per weekly cohort of first login (and per arm)."""
    weekly = enriched.withColumn("login_week", week_start("first_login_dt"))
    keys = ["login_week", "ab_group"] if with_arm else ["login_week"]
    return kpi_report(weekly, keys)


def ab_cumulative_daily(enriched: DataFrame) -> DataFrame:
    """Cumulative arm sizes and activation and habit rates by first-login date.

    Users are first reduced to one row per login date with each arm's
    counts (a pivot over the fixed arm values), so the running sums run over
    at most one row per calendar day whatever the number of users.
    """
    daily = enriched.where(F.col("first_login_dt").isNotNull()) \
        .groupBy(F.col("first_login_dt").alias("login_date")).agg(*[
            agg for arm in ARMS for agg in (
                F.count_if(F.col("ab_group") == arm).alias(f"n_{arm}"),
                sum_as_long(F.when(F.col("ab_group") == arm, F.col("activacion"))).alias(f"a_{arm}"),
                sum_as_long(F.when(F.col("ab_group") == arm, F.col("habito_calc"))).alias(f"h_{arm}"),
            )])
    running = Window.orderBy("login_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select("login_date", *[
        F.sum(c).over(running).alias(c) for arm in ARMS for c in (f"n_{arm}", f"a_{arm}", f"h_{arm}")])
    stack = ", ".join(f"'{arm}', n_{arm}, a_{arm}, h_{arm}" for arm in ARMS)
    long = cum.selectExpr("login_date", f"stack({len(ARMS)}, {stack}) AS (ab_group, n_users, a, h)")
    return long.where(F.col("n_users") > 0).select(
        "login_date", "ab_group", F.col("n_users").cast("bigint"),
        rate_pct("a", "n_users").alias("activation_rate"),
        rate_pct("h", "n_users").alias("habit_rate"))


def ab_metrics_sample_estimate(metrics: DataFrame, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    """Per-arm rates from an independent per-user sample of ``fraction``.

    Inclusion is a seeded hash draw of the user id, so the sample is the
    same for the same seed and input whatever the partitioning.
    """
    sampled = metrics.where(uniform_draw("user_id", seed) < F.lit(fraction))
    report = kpi_report(sampled, ["ab_group"])
    return report.select(
        "ab_group", F.col("total_users").alias("sampled_users"),
        *[F.col(r).alias(f"{r}_est")
          for r in ("activation_rate", "setup_rate", "habit_rate", "drop_rate")])


_CELL_FLAGS = tuple(flag for _, flag in OUTCOMES)


def _poisson_weights(seed: int):
    def draw(batches):
        for pdf in batches:
            out = pdf.copy()
            weights = np.empty(len(pdf), dtype="int64")
            for i, (rep, cell, n) in enumerate(zip(pdf["replicate"], pdf["cell_id"], pdf["n"])):
                # Seed words must be non-negative: take the 64-bit cell hash unsigned.
                rng = np.random.default_rng([seed, int(rep), int(cell) % (1 << 64)])
                weights[i] = rng.poisson(float(n))
            out["w"] = weights
            yield out
    return draw


def ab_bootstrap_intervals(metrics: DataFrame, replicates: int = 1000, level: float = 0.95,
                           seed: int = 42) -> DataFrame:
    """Poisson-bootstrap confidence intervals of treatment minus control rates.

    Each user would get an independent Poisson(1) weight per replicate.
    Users with the same arm and outcome flags are interchangeable, and a sum
    of ``n`` Poisson(1) weights is Poisson(n), so the bootstrap draws one
    weight per (replicate, cell) instead of per (replicate, user).  The cell
    table has at most 2 x 3^4 rows, so the replicate table stays small
    whatever the number of users; the draws run in Arrow batches.
    """
    flag_cols = [F.coalesce(F.col(f), F.lit(-1)).alias(f) for f in _CELL_FLAGS]
    cells = metrics.where(F.col("ab_group").isin(*ARMS)) \
        .groupBy("ab_group", *flag_cols).agg(F.count(F.lit(1)).alias("n"))
    cells = cells.withColumn("cell_id", F.xxhash64("ab_group", *_CELL_FLAGS))
    reps = cells.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    schema = T.StructType(reps.schema.fields + [T.StructField("w", T.LongType())])
    weighted = reps.repartition(max(1, min(replicates // 50, 64)), "replicate") \
        .mapInPandas(_poisson_weights(seed), schema)
    per_rep = weighted.groupBy("replicate").agg(*[
        agg for arm in ARMS for agg in
        [F.sum(F.when(F.col("ab_group") == arm, F.col("w"))).alias(f"w_{arm}")] + [
            F.sum(F.when((F.col("ab_group") == arm) & (F.col(flag) == 1), F.col("w")))
            .alias(f"x_{arm}_{name}") for name, flag in OUTCOMES]])
    stack = ", ".join(
        f"'{name}', try_divide(x_{TREATMENT}_{name}, w_{TREATMENT}) * 100 - "
        f"try_divide(x_{CONTROL}_{name}, w_{CONTROL}) * 100" for name, _ in OUTCOMES)
    diffs = per_rep.selectExpr(f"stack({len(OUTCOMES)}, {stack}) AS (metric, diff)")
    lo, hi = (1.0 - level) / 2.0, 1.0 - (1.0 - level) / 2.0
    intervals = diffs.where(F.col("diff").isNotNull()).groupBy("metric").agg(
        F.percentile("diff", lo).alias("ci_low"), F.percentile("diff", hi).alias("ci_high"),
        F.count(F.lit(1)).alias("n_replicates"))
    point = _per_metric(_arm_counts(metrics)).where(
        (F.col("n_control") > 0) & (F.col("n_treatment") > 0)).select(
        "metric", (rate_pct("x_t", "n_treatment") - rate_pct("x_c", "n_control")).alias("diff"))
    return point.join(intervals, "metric", "inner").select(
        "metric", "diff", "ci_low", "ci_high", F.lit(level).alias("level"), "n_replicates")


__all__ = [
    "ab_assignment", "ab_balance_check", "ab_bootstrap_intervals", "ab_cumulative_daily",
    "ab_distribution", "ab_metrics_sample_estimate", "ab_power_analysis", "ab_random_assignment",
    "ab_significance", "metrics_by_login_week", "onboarded_users", "sample_ratio_mismatch",
    "segment_ab_significance", "significance",
]
