"""Cohort, latency and habit-sensitivity analyses of the onboarded users.

These read the intermediate relations of the metrics build
(``plans.metrics.MetricsParts``): the (user, segment, date) activity
counts of onboarded users with their day offsets, and the enriched
per-user table.  Working on daily counts instead of raw transactions keeps
every shuffle bounded by active user-days, and a seller holding a third of
all rows adds only one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardkit.config import DEFAULT_HABIT_RULES, HABIT_WINDOW_END, HABIT_WINDOW_START
from onboardkit.functions.dates import week_start
from onboardkit.functions.labels import segment_label
from onboardkit.functions.rates import rate_pct
from onboardkit.operators.habit import qualifying_column, rule_measure

SEGMENT_RULE_INDEX = {rule.segment: i for i, rule in enumerate(DEFAULT_HABIT_RULES)}


def window_activity(activity: DataFrame, start: int = HABIT_WINDOW_START,
                    end: int = HABIT_WINDOW_END) -> DataFrame:
    """Daily activity rows whose day offset lies in [start, end]."""
    return activity.where(F.col("diff_days").between(start, end))


def qualifying_rows(rules=DEFAULT_HABIT_RULES, segment_col: str = "user_segment") -> F.Column:
    """Per daily row: the rows the habit rule of the user's segment counts."""
    expr = None
    for i, rule in enumerate(rules):
        cond = F.col(segment_col) == rule.segment
        val = F.col(qualifying_column(i))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return F.coalesce(expr, F.lit(0)) if expr is not None else F.lit(0)


def rule_is_days(rules=DEFAULT_HABIT_RULES, segment_col: str = "user_segment") -> F.Column:
    """True when the user's rule counts distinct active days (else rows)."""
    days = [r.segment for r in rules if r.measure == "active_days"]
    return F.coalesce(F.col(segment_col).isin(*days), F.lit(False)) if days else F.lit(False)


def user_daily_progress(activity: DataFrame, metrics: DataFrame, rules=DEFAULT_HABIT_RULES,
                        end: int | None = None) -> DataFrame:
    """Per metrics user and active day in the window: that day's habit progress.

    ``progress`` is 1 for a day with a qualifying row (active-days rules)
    or the number of qualifying rows (row rules).  One row per user-day, so
    running sums per user are cheap.
    """
    users = metrics.select("user_id", F.col("segment").alias("user_segment"))
    win = activity if end is None else activity.where(F.col("diff_days").between(0, end))
    joined = win.join(users, "user_id", "inner") \
        .withColumn("q", qualifying_rows(rules))
    per_day = joined.groupBy("user_id", "user_segment", "transaction_dt", "diff_days") \
        .agg(F.sum("q").alias("q"))
    return per_day.withColumn(
        "progress", F.when(rule_is_days(rules), (F.col("q") > 0).cast("long")).otherwise(F.col("q")))


def habit_reached_day(activity: DataFrame, metrics: DataFrame, rules=DEFAULT_HABIT_RULES,
                      start: int = HABIT_WINDOW_START, end: int = HABIT_WINDOW_END) -> DataFrame:
    """For users with a habit: the first day offset at which the rule held."""
    minimum = {r.segment: r.minimum for r in rules}
    need = None
    for seg, m in minimum.items():
        need = F.when(F.col("user_segment") == seg, F.lit(m)) if need is None \
            else need.when(F.col("user_segment") == seg, F.lit(m))
    habit_users = metrics.where(F.col("habito_calc") == 1)
    progress = user_daily_progress(window_activity(activity, start, end), habit_users, rules)
    running = Window.partitionBy("user_id").orderBy("diff_days") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = progress.withColumn("cum", F.sum("progress").over(running)) \
        .where(F.col("cum") >= need) \
        .groupBy("user_id").agg(F.min("diff_days").cast("int").alias("reached_day"))
    return habit_users.join(reached, "user_id", "inner") \
        .select("user_id", "segment", "ab_group", "reached_day")


def habit_reached_day_by_arm(reached: DataFrame, metrics: DataFrame, start: int = HABIT_WINDOW_START,
                             end: int = HABIT_WINDOW_END) -> DataFrame:
    """How fast each arm forms the habit: users who first met the rule by each day.

    ``reached`` is the result of ``habit_reached_day``.  Every day of the window has a
    row per arm, also without users.  ``pct_of_habit_users`` is the share of the arm's
    users with a habit (its speed), ``pct_of_arm`` that of all its users (its reach).
    """
    arms = metrics.groupBy("ab_group").agg(
        F.count(F.lit(1)).alias("arm_users"), F.count_if(F.col("habito_calc") == 1).alias("habit_users"))
    days = arms.withColumn("reached_day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    found = reached.groupBy("ab_group", "reached_day").agg(F.count(F.lit(1)).alias("n_users"))
    so_far = Window.partitionBy("ab_group").orderBy("reached_day")
    return days.join(found, ["ab_group", "reached_day"], "left") \
        .withColumn("n_users", F.coalesce("n_users", F.lit(0).cast("bigint"))) \
        .withColumn("cumulative_users", F.sum("n_users").over(so_far)) \
        .select("ab_group", "reached_day", "n_users", "cumulative_users",
                rate_pct("cumulative_users", "habit_users").alias("pct_of_habit_users"),
                rate_pct("cumulative_users", "arm_users").alias("pct_of_arm"))


def habit_threshold_sweep(enriched: DataFrame, minimums=range(1, 11),
                          rules=DEFAULT_HABIT_RULES, segments=(1, 2)) -> DataFrame:
    """Habit rate per segment for each minimum in ``minimums``.

    ``enriched`` holds each user's segment and habit measures.
    """
    per_user = enriched.where(F.col("segment").isin(*segments)) \
        .select("segment", rule_measure(rules).alias("measure"))
    aggs = [F.count(F.lit(1)).alias("n_users")] + [
        F.count_if(F.col("measure") >= m).alias(f"m{m}") for m in minimums]
    wide = per_user.groupBy("segment").agg(*aggs)
    stack = ", ".join(f"{m}, m{m}" for m in minimums)
    return wide.selectExpr("segment", "n_users",
                           f"stack({len(list(minimums))}, {stack}) AS (minimum, habit_users)") \
        .select("segment", F.col("minimum").cast("int"), "n_users", "habit_users",
                rate_pct("habit_users", "n_users").alias("habit_rate"))


def habit_window_sweep(activity: DataFrame, metrics: DataFrame, window_ends=(7, 14, 30, 60, 90),
                       rules=DEFAULT_HABIT_RULES, segments=(1, 2)) -> DataFrame:
    """Habit rate per segment for each window end, at each rule's minimum."""
    users = metrics.where(F.col("segment").isin(*segments))
    widest = max(window_ends)
    progress = user_daily_progress(activity, users, rules, end=widest)
    minimum = None
    for r in rules:
        minimum = F.when(F.col("segment") == r.segment, F.lit(r.minimum)) if minimum is None \
            else minimum.when(F.col("segment") == r.segment, F.lit(r.minimum))
    measures = progress.groupBy("user_id").agg(*[
        F.sum(F.when(F.col("diff_days") <= e, F.col("progress"))).alias(f"e{e}")
        for e in window_ends])
    per_user = users.join(measures, "user_id", "left")
    aggs = [F.count(F.lit(1)).alias("n_users")] + [
        F.count_if(F.coalesce(F.col(f"e{e}"), F.lit(0)) >= minimum).alias(f"h{e}")
        for e in window_ends]
    wide = per_user.groupBy("segment").agg(*aggs)
    stack = ", ".join(f"{e}, h{e}" for e in window_ends)
    return wide.selectExpr("segment", "n_users",
                           f"stack({len(window_ends)}, {stack}) AS (window_days, habit_users)") \
        .select("segment", F.col("window_days").cast("int"), "n_users", "habit_users",
                rate_pct("habit_users", "n_users").alias("habit_rate"))


def cohort_daily_activity(enriched: DataFrame, activity: DataFrame,
                          days: int = HABIT_WINDOW_END) -> DataFrame:
    """Share of each weekly login cohort active on each day 0..``days`` since login.

    Every (week, day) cell is present, zeros included: the grid is the
    cohort sizes exploded over the fixed day range, not a cross join.
    """
    users = enriched.where(F.col("first_login_dt").isNotNull()) \
        .select("user_id", week_start("first_login_dt").alias("login_week"))
    sizes = users.groupBy("login_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(days))))
    active = activity.where(F.col("diff_days").between(0, days)) \
        .select("user_id", F.col("diff_days").alias("day_offset")).distinct() \
        .join(users, "user_id", "inner") \
        .groupBy("login_week", "day_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return grid.join(active, ["login_week", "day_offset"], "left").select(
        "login_week", F.col("day_offset").cast("int"), "cohort_size",
        F.coalesce("active_users", F.lit(0).cast("bigint")).alias("active_users"),
        rate_pct(F.coalesce("active_users", F.lit(0)), "cohort_size").alias("active_pct"))


def retention_by_arm(enriched: DataFrame, activity: DataFrame, weeks: int = 4) -> DataFrame:
    """Share of each arm's users who transact in weeks 1..``weeks`` after first login.

    Days 0 to 6 are week 0.  Users without a first login are left out; every
    (arm, week) is present, zeros included.
    """
    users = enriched.where(F.col("first_login_dt").isNotNull()).select("user_id", "ab_group")
    grid = users.groupBy("ab_group").agg(F.count(F.lit(1)).alias("arm_users")) \
        .withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    active = activity.where(F.col("diff_days").between(7, 7 * weeks + 6)) \
        .select("user_id", F.floor(F.col("diff_days") / 7).cast("int").alias("week")).distinct() \
        .join(users, "user_id").groupBy("ab_group", "week").agg(F.count(F.lit(1)).alias("active"))
    active_users = F.coalesce("active", F.lit(0).cast("bigint"))
    return grid.join(active, ["ab_group", "week"], "left").select(
        "ab_group", "week", "arm_users", active_users.alias("active_users"),
        rate_pct(active_users, "arm_users").alias("retention_pct"))


def time_to_first_transaction(activity: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per metrics user: first non-negative day offset and rows before login."""
    per_user = activity.groupBy("user_id").agg(
        F.min(F.when(F.col("diff_days") >= 0, F.col("diff_days"))).cast("int").alias("first_tx_offset"),
        F.coalesce(F.sum(F.when(F.col("diff_days") < 0, F.col("n_rows"))), F.lit(0))
        .cast("bigint").alias("rows_before_login"))
    return enriched.select("user_id", "segment", "ab_group") \
        .join(per_user, "user_id", "left") \
        .select("user_id", "segment", "ab_group", "first_tx_offset",
                F.coalesce("rows_before_login", F.lit(0).cast("bigint")).alias("rows_before_login"))


def milestone_latencies(enriched: DataFrame, first_tx: DataFrame) -> DataFrame:
    """Long table (segment_nombre, milestone, latency) of non-negative latencies."""
    base = enriched.select(
        "user_id", segment_label("segment").alias("segment_nombre"),
        F.datediff("activacion_dt", "first_login_dt").alias("activation"),
        F.datediff("setup_dt", "first_login_dt").alias("setup")) \
        .join(first_tx.select("user_id", F.col("first_tx_offset").alias("first_transaction")),
              "user_id", "left")
    long = base.where(F.col("segment_nombre").isNotNull()).select(
        "segment_nombre", F.explode(F.array(*[
            F.struct(F.lit(m).alias("milestone"), F.col(m).alias("latency"))
            for m in ("activation", "setup", "first_transaction")])).alias("l"))
    return long.select("segment_nombre", "l.milestone", "l.latency") \
        .where(F.col("latency").isNotNull() & (F.col("latency") >= 0))


def nearest_rank_quantiles(values: DataFrame, keys, value_col: str, quantiles) -> DataFrame:
    """Exact nearest-rank quantiles of ``value_col`` per group of ``keys``.

    Values are first counted per (group, value), so the sort runs over
    distinct values (day counts), not rows; a running count then finds the
    smallest value whose cumulative share reaches each quantile.
    """
    keys = list(keys)
    hist = values.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy(value_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("cum", F.sum("c").over(w)) \
        .withColumn("n", F.sum("c").over(Window.partitionBy(*keys)))
    aggs = [F.first("n").alias("n_users"), F.max(value_col).alias("max_value")]
    for name, q in quantiles:
        aggs.append(F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col(value_col)))
                    .alias(name))
    return cum.groupBy(*keys).agg(*aggs)


def milestone_latency_quantiles(enriched: DataFrame, first_tx: DataFrame) -> DataFrame:
    """Median and 90th percentile days to each milestone per segment (exact)."""
    lat = milestone_latencies(enriched, first_tx)
    q = nearest_rank_quantiles(lat, ["segment_nombre", "milestone"], "latency",
                               [("p50", 0.5), ("p90", 0.9)])
    return q.select("segment_nombre", "milestone", F.col("n_users").cast("bigint"),
                    F.col("p50").cast("int"), F.col("p90").cast("int"),
                    F.col("max_value").cast("int").alias("max_days"))


def milestone_latency_quantiles_approx(enriched: DataFrame, first_tx: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """As the exact version, with p50 and p90 from Spark's quantile sketch."""
    lat = milestone_latencies(enriched, first_tx)
    return lat.groupBy("segment_nombre", "milestone").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("latency", [0.5, 0.9], accuracy).alias("q"),
        F.max("latency").cast("int").alias("max_days")) \
        .select("segment_nombre", "milestone", "n_users", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p90"), "max_days")


OFFSET_BUCKETS = ("before_login", "window", "after_window", "unknown")


def transaction_offset_profile(activity_all_dates: DataFrame,
                               end: int = HABIT_WINDOW_END) -> DataFrame:
    """Onboarded users' transactions before login, in the window, after it, or undatable.

    ``activity_all_dates`` holds the daily counts of onboarded users with
    their ``diff_days`` (NULL when either date is NULL).  Rows are summed per
    user first, so users are counted without distinct counts; the stack gives
    all four rows even when empty.
    """
    d = F.col("diff_days")
    bucket = F.when(d.isNull(), "unknown").when(d < 0, "before_login") \
        .when(d <= end, "window").otherwise("after_window")
    per_user = activity_all_dates.withColumn("bucket", bucket).groupBy("user_id").agg(*[
        F.sum(F.when(F.col("bucket") == b, F.col("n_rows"))).alias(f"b{i}")
        for i, b in enumerate(OFFSET_BUCKETS)])
    aggs = []
    for i in range(len(OFFSET_BUCKETS)):
        aggs.append(F.coalesce(F.sum(f"b{i}"), F.lit(0)).cast("bigint").alias(f"r{i}"))
        aggs.append(F.count(f"b{i}").alias(f"u{i}"))
    stack = ", ".join(f"'{b}', r{i}, u{i}" for i, b in enumerate(OFFSET_BUCKETS))
    return per_user.agg(*aggs).selectExpr(
        f"stack({len(OFFSET_BUCKETS)}, {stack}) AS (bucket, n_rows, n_users)")


def type_mix_by_segment(window_rows: DataFrame) -> DataFrame:
    """Window rows and users per (resolved segment, transaction type)."""
    return window_rows.groupBy("user_segment", "type").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"))


def activity_percentiles(window_counts: DataFrame, metrics: DataFrame, segments=(1, 2)) -> DataFrame:
    """Distribution of first-window transaction rows per user, by segment.

    ``window_counts`` is (user_id, window_rows) for users with window rows.
    """
    users = metrics.where(F.col("segment").isin(*segments)).select("user_id", "segment") \
        .join(window_counts, "user_id", "left") \
        .select("segment", F.coalesce("window_rows", F.lit(0).cast("bigint")).alias("window_rows"))
    q = nearest_rank_quantiles(users, ["segment"], "window_rows",
                               [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)])
    means = users.groupBy("segment").agg(F.avg("window_rows").alias("mean_rows"))
    return q.join(means, "segment").select(
        "segment", F.col("n_users").cast("bigint"), F.col("p50").cast("bigint"),
        F.col("p90").cast("bigint"), F.col("p99").cast("bigint"),
        F.col("max_value").cast("bigint").alias("max_rows"), "mean_rows")


def habit_source_agreement(enriched: DataFrame, start: int = HABIT_WINDOW_START,
                           end: int = HABIT_WINDOW_END) -> DataFrame:
    """Users by (source habit date in window, computed habit flag)."""
    source = F.coalesce(F.datediff("habito_dt", "first_login_dt").between(start, end), F.lit(False))
    return enriched.groupBy(source.alias("source_habit"), "habito_calc") \
        .agg(F.count(F.lit(1)).alias("n_users"))


def monthly_lifecycle(metrics: DataFrame, activity: DataFrame) -> DataFrame:
    """New, retained, returning and lost users per calendar month and segment.

    A user is active in a month with a transaction in it on or after their first
    login.  ``activity`` holds daily rows with ``diff_days``.  ``lost_users`` were
    not active in the next month; it is NULL in the latest month of the result, whose
    next one is not over.
    """
    months = activity.where(F.col("diff_days") >= 0) \
        .select("user_id", F.trunc("transaction_dt", "month").alias("activity_month")).distinct()
    by_month = Window.partitionBy("user_id").orderBy("activity_month")
    before, after = F.lag("activity_month").over(by_month), F.lead("activity_month").over(by_month)
    placed = metrics.select("user_id", "segment").join(months, "user_id").select(
        "segment", "activity_month", before.alias("before"), after.alias("after"))
    month = F.col("activity_month")
    in_a_row = F.col("before") == F.add_months(month, -1)
    counted = placed.groupBy("activity_month", "segment").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(in_a_row).alias("retained_users"),
        F.count_if(~in_a_row).alias("returning_users"),
        F.count_if(F.col("after").isNull() | (F.col("after") != F.add_months(month, 1))).alias("lost"))
    # The report has a few rows per month, so one task may see all of them.
    latest = F.max("activity_month").over(Window.partitionBy())
    return counted.withColumn("lost_users", F.when(month < latest, F.col("lost"))).drop("lost")
