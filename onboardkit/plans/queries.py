"""Named queries over the raw extracts in a folder.

Every function takes ``(spark, base_dir)``, reads the extracts found in
``base_dir`` (``<name>.parquet``) and returns a lazy DataFrame; nothing is
collected.  Jobs that write (ingest, the batch job, the keyed-table
upkeep) write under a fresh folder below the session's shared checkpoint
location and return what they stored, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardkit.config import (
    ONBOARDING_TABLE, SEGMENT_SELLERS, TRANSACTIONS_TABLE, USERS_TABLE,
)
from onboardkit.operators import (
    approx, audit, cohorts, experiment, history, incremental, models, reports, versions,
)
from onboardkit.operators.habit import fill_measures, habit_flag, measure_column
from onboardkit.operators.prepare import (
    dedupe_onboarding, flags_from_dates, resolve_segments, segment_changes, segment_votes, type_onboarding,
)
from onboardkit.operators.skew import join_spread
from onboardkit.plans.metrics import MetricsParts
from onboardkit.schemas import METRICS_COLUMNS
from onboardkit.session import work_location
from onboardkit.sources.raw import read_onboarding, read_raw_tables, read_transactions, read_users

UTC = _dt.timezone.utc
AS_OF_CUTOFF = _dt.datetime(2024, 5, 1, tzinfo=UTC)
INCREMENT_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=UTC)


def _parts(spark: SparkSession, base_dir: str, materialize: bool = False) -> MetricsParts:
    return MetricsParts(read_onboarding(spark, base_dir), read_transactions(spark, base_dir),
                        materialize=materialize)


def _shared_parts(spark: SparkSession, base_dir: str) -> MetricsParts:
    """Parts for reports that read both the metrics and the daily activity."""
    return _parts(spark, base_dir, materialize=True)


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _parts(spark, base_dir).metrics


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a result as a table in a fresh folder and return it, read back."""
    path = work_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _enriched(parts: MetricsParts) -> DataFrame:
    """Metrics rows with the kept onboarding record's dates and return flag."""
    return parts.enriched.select(*METRICS_COLUMNS, "first_login_dt", "activacion_dt",
                                 "setup_dt", "habito_dt", "return")


# --- core metrics and its steps -------------------------------------------

def user_metrics(spark, base_dir):
    """Per-user outcomes for every onboarded user with a resolved segment."""
    return _metrics(spark, base_dir)


def valid_segment_metrics(spark, base_dir):
    """Per-user metrics of segments 1 and 2 only."""
    return reports.valid_segment_metrics(_metrics(spark, base_dir))


def onboarding_dedup(spark, base_dir):
    """One typed onboarding record per user."""
    return dedupe_onboarding(type_onboarding(read_onboarding(spark, base_dir)))


def segment_votes_query(spark, base_dir):
    """Rows per (user, segment) over the whole transaction log."""
    return segment_votes(read_transactions(spark, base_dir))


def resolved_segments(spark, base_dir):
    """Most frequent segment of each transacting user."""
    return resolve_segments(read_transactions(spark, base_dir))


def segment_migration(spark, base_dir, earlier: _dt.datetime = AS_OF_CUTOFF,
                      later: _dt.datetime = INCREMENT_CUTOFF):
    """Users whose segment changed between two load times, such as individuals who became sellers."""
    return segment_changes(read_transactions(spark, base_dir), earlier, later)


def flags_from_dates_query(spark, base_dir):
    """Activation and setup flags defined by the milestone dates."""
    return flags_from_dates(onboarding_dedup(spark, base_dir))


def habit_window_transactions(spark, base_dir):
    """Transaction rows inside each metrics user's habit window, with user context."""
    parts = _parts(spark, base_dir)
    return window_rows(parts)


def window_rows(parts: MetricsParts) -> DataFrame:
    """Row-level window transactions of metrics users (repeats kept)."""
    cfg = parts.config
    users = parts.enriched.select("user_id", F.col("segment").alias("user_segment"),
                                  "ab_group", "first_login_dt")
    rows = join_spread(parts.transactions, users) \
        .withColumn("diff_days", F.datediff("transaction_dt", "first_login_dt"))
    return rows.where(F.col("diff_days").between(cfg.window_start, cfg.window_end)).select(
        "user_id", "transaction_dt", "type", "segment", "user_segment", "ab_group", "diff_days")


def _habit_part(parts: MetricsParts, segment: int) -> DataFrame:
    """Users of a segment with activity that counts, from the measures the metrics are built on."""
    rule_index = [i for i, r in enumerate(parts.config.habit_rules) if r.segment == segment][0]
    rule = parts.config.habit_rules[rule_index]
    name = "active_days" if rule.measure == "active_days" else "collections"
    return parts.enriched.where((F.col("segment") == segment) & (F.col(measure_column(rule_index)) > 0)).select(
        "user_id", "ab_group", F.col(measure_column(rule_index)).cast("bigint").alias(name),
        (F.col(measure_column(rule_index)) >= rule.minimum).cast("int").alias("habito_calc"))


def habit_active_days(spark, base_dir):
    """Individuals' distinct active days in the window and their habit flag."""
    return _habit_part(_parts(spark, base_dir), 1)


def habit_collections(spark, base_dir):
    """Sellers' collections in the window and their habit flag."""
    return _habit_part(_parts(spark, base_dir), SEGMENT_SELLERS)


# --- experiment -----------------------------------------------------------

def ab_assignment(spark, base_dir):
    """Stable hash arm for every onboarded user."""
    return experiment.ab_assignment(read_onboarding(spark, base_dir))


def ab_random_assignment(spark, base_dir):
    """Seeded random arm for every onboarded user."""
    return experiment.ab_random_assignment(read_onboarding(spark, base_dir))


def ab_distribution(spark, base_dir):
    """Arm sizes over all onboarded users."""
    return experiment.ab_distribution(ab_assignment(spark, base_dir))


def ab_metrics(spark, base_dir):
    """Outcomes per arm."""
    return reports.ab_metrics(_metrics(spark, base_dir))


def ab_differences(spark, base_dir):
    """Treatment minus control rates."""
    return reports.ab_differences(_metrics(spark, base_dir))


def ab_significance(spark, base_dir):
    """Two-proportion z-test per outcome."""
    return experiment.ab_significance(_metrics(spark, base_dir))


def segment_ab_significance(spark, base_dir):
    """Two-proportion z-test per outcome within each segment."""
    return experiment.segment_ab_significance(_metrics(spark, base_dir))


def sample_ratio_mismatch(spark, base_dir):
    """Chi-square check of the arm split."""
    return experiment.sample_ratio_mismatch(_metrics(spark, base_dir))


def ab_balance_check(spark, base_dir):
    """Segment mix within each arm."""
    return experiment.ab_balance_check(_metrics(spark, base_dir))


def ab_power_analysis(spark, base_dir):
    """Minimum detectable effects for the current arm sizes."""
    return experiment.ab_power_analysis(_metrics(spark, base_dir))


def ab_cumulative_daily(spark, base_dir):
    """Cumulative arm sizes and rates by first-login date."""
    return experiment.ab_cumulative_daily(_enriched(_parts(spark, base_dir)))


def ab_metrics_by_login_week(spark, base_dir):
    """Outcomes per arm within each weekly login cohort."""
    return experiment.metrics_by_login_week(_enriched(_parts(spark, base_dir)))


def ab_metrics_sample_estimate(spark, base_dir):
    """Per-arm rates from a seeded 10% user sample."""
    return experiment.ab_metrics_sample_estimate(_metrics(spark, base_dir))


def ab_bootstrap_intervals(spark, base_dir):
    """Bootstrap intervals of treatment minus control rates."""
    return experiment.ab_bootstrap_intervals(_metrics(spark, base_dir))


# --- dashboard reports ----------------------------------------------------

def funnel_totals(spark, base_dir):
    """Overall stage counts."""
    return reports.funnel_totals(_metrics(spark, base_dir))


def funnel_stages(spark, base_dir):
    """Four funnel stages with shares of registration."""
    return reports.funnel_stages(_metrics(spark, base_dir))


def segment_metrics(spark, base_dir):
    """Outcomes per segment label."""
    return reports.segment_metrics(_metrics(spark, base_dir))


def segment_ab_metrics(spark, base_dir):
    """Outcomes per segment label and arm."""
    return reports.segment_ab_metrics(_metrics(spark, base_dir))


def habit_distribution(spark, base_dir):
    """Habit pie counts and shares."""
    return reports.habit_distribution(_metrics(spark, base_dir))


def habit_summary(spark, base_dir):
    """Headline habit figures."""
    return reports.habit_summary(_metrics(spark, base_dir))


def habit_by_group(spark, base_dir):
    """Habit rate per arm."""
    return reports.habit_by_group(_metrics(spark, base_dir))


def population_overview(spark, base_dir):
    """Headline population counts."""
    return reports.population_overview(_metrics(spark, base_dir))


def segment_distribution(spark, base_dir):
    """Users per resolved segment code."""
    return reports.segment_distribution(_metrics(spark, base_dir))


def filter_options(spark, base_dir):
    """Values offered by the drill-down filters."""
    return reports.filter_options(_metrics(spark, base_dir))


DRILL_DOWN = {"ab_group": "treatment", "segment_nombre": "Sellers", "outcome": "Con Hábito"}


def filter_match_count(spark, base_dir):
    """Rows kept by the default drill-down filter, out of all rows."""
    return reports.filter_match_count(_metrics(spark, base_dir), **DRILL_DOWN)


def metrics_key_audit(spark, base_dir):
    """Rows against distinct users of the metrics table."""
    return reports.key_audit(_metrics(spark, base_dir))


def funnel_by_user_attribute(spark, base_dir):
    """Outcomes per acquisition channel of the current user dimension."""
    metrics = _metrics(spark, base_dir)
    users = audit.current_users(read_users(spark, base_dir)) \
        .select("user_id", "acquisition_channel")
    return reports.kpi_report(metrics.join(users, "user_id", "left"), ["acquisition_channel"])


def users_current_dimension(spark, base_dir):
    """Latest version of each user with a normalised channel."""
    return audit.current_users(read_users(spark, base_dir))


def dashboard_cube(spark, base_dir):
    """Outcomes for all combinations of arm, segment, country and channel, stored and read back."""
    return _stored(spark, "dashboard_cube", reports.dashboard_cube(
        _metrics(spark, base_dir), audit.current_users(read_users(spark, base_dir))))


def ab_metrics_by_channel(spark, base_dir):
    """Outcomes per acquisition channel and arm."""
    users = audit.current_users(read_users(spark, base_dir)).select("user_id", "acquisition_channel")
    return reports.kpi_report(_metrics(spark, base_dir).join(users, "user_id", "left"), ["acquisition_channel", "ab_group"])


def transactions_with_user_version(spark, base_dir):
    """Every transaction with its user's attributes as of its date, stored and read back."""
    return _stored(spark, "transactions_with_user_version", versions.with_user_version(
        read_transactions(spark, base_dir), read_users(spark, base_dir)))


# --- audits ---------------------------------------------------------------

def input_row_counts(spark, base_dir):
    """Rows per raw extract."""
    return audit.input_row_counts(read_raw_tables(spark, base_dir))


def distinct_user_counts(spark, base_dir):
    """Distinct user ids per raw extract."""
    return audit.distinct_user_counts(read_raw_tables(spark, base_dir))


def users_without_transactions(spark, base_dir):
    """Onboarded ids with no transaction."""
    return audit.users_without_transactions(read_onboarding(spark, base_dir),
                                            read_transactions(spark, base_dir))


def segment_filter_audit(spark, base_dir):
    """Users removed by the segment requirement."""
    return audit.segment_filter_audit(read_onboarding(spark, base_dir),
                                      _metrics(spark, base_dir))


def integrity_report(spark, base_dir):
    """Ids present in one extract and missing from another."""
    t = read_raw_tables(spark, base_dir)
    return audit.integrity_report(t[ONBOARDING_TABLE], t[USERS_TABLE], t[TRANSACTIONS_TABLE])


def quality_report(spark, base_dir):
    """Missing values, bad dates, repeated keys and rows per extract."""
    return audit.quality_report(read_raw_tables(spark, base_dir))


def id_format_audit(spark, base_dir):
    """Missing, padded and malformed ids per extract."""
    t = read_raw_tables(spark, base_dir)
    return audit.id_format_audit(t, t[ONBOARDING_TABLE])


def duplicate_transaction_audit(spark, base_dir):
    """Exact repeats in the transaction log."""
    return audit.duplicate_transaction_audit(read_transactions(spark, base_dir))


def late_arrival_report(spark, base_dir):
    """Late and undated rows per load day."""
    return audit.late_arrival_report(read_transactions(spark, base_dir))


def onboarding_conflicts(spark, base_dir):
    """Users registered more than once and whether their records disagree."""
    return audit.onboarding_conflicts(read_onboarding(spark, base_dir))


def flag_date_consistency(spark, base_dir):
    """Agreement of milestone flags and dates."""
    return audit.flag_date_consistency(onboarding_dedup(spark, base_dir))


def milestone_order_check(spark, base_dir):
    """Records with out-of-order milestone dates."""
    return audit.milestone_order_check(onboarding_dedup(spark, base_dir))


def mixed_segment_users(spark, base_dir):
    """Users whose transactions carry conflicting segments."""
    tx = read_transactions(spark, base_dir).where(F.col("user_id").isNotNull())
    return audit.mixed_segment_users(segment_votes(tx))


def top_transactors(spark, base_dir):
    """The 20 users with most transaction rows."""
    return audit.top_transactors(read_transactions(spark, base_dir))


# --- cohorts, latencies, habit sensitivity --------------------------------

def cohort_funnel_by_week(spark, base_dir):
    """Funnel and rates per weekly login cohort."""
    return experiment.metrics_by_login_week(_enriched(_parts(spark, base_dir)), with_arm=False)


def cohort_daily_activity(spark, base_dir):
    """Retention matrix of weekly cohorts over days 0..30."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.cohort_daily_activity(_enriched(parts), parts.activity)


def retention_by_arm(spark, base_dir):
    """Share of each arm transacting in weeks 1 to 4 after first login."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.retention_by_arm(_enriched(parts), parts.activity)


def time_to_first_transaction(spark, base_dir):
    """Days to first transaction and rows before login."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.time_to_first_transaction(parts.activity, parts.metrics)


def milestone_latency_quantiles(spark, base_dir):
    """Exact latency quantiles per segment and milestone."""
    parts = _shared_parts(spark, base_dir)
    first_tx = cohorts.time_to_first_transaction(parts.activity, parts.metrics)
    return cohorts.milestone_latency_quantiles(_enriched(parts), first_tx)


def milestone_latency_quantiles_approx(spark, base_dir):
    """Sketch-based latency quantiles per segment and milestone."""
    parts = _shared_parts(spark, base_dir)
    first_tx = cohorts.time_to_first_transaction(parts.activity, parts.metrics)
    return cohorts.milestone_latency_quantiles_approx(_enriched(parts), first_tx)


def habit_reached_day(spark, base_dir):
    """First day offset at which each habit user met the rule."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.habit_reached_day(parts.activity, parts.metrics, parts.config.habit_rules,
                                     parts.config.window_start, parts.config.window_end)


def habit_reached_day_by_arm(spark, base_dir):
    """Users of each arm who first met the habit rule by each day of the window."""
    parts = _shared_parts(spark, base_dir)
    window = parts.config.window_start, parts.config.window_end
    reached = cohorts.habit_reached_day(parts.activity, parts.metrics, parts.config.habit_rules, *window)
    return cohorts.habit_reached_day_by_arm(reached, parts.metrics, *window)


def monthly_user_lifecycle(spark, base_dir):
    """New, retained, returning and lost users per month and segment."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.monthly_lifecycle(parts.metrics, parts.activity)


def transaction_offset_profile(spark, base_dir):
    """Onboarded users' transactions by position relative to first login."""
    return cohorts.transaction_offset_profile(_parts(spark, base_dir).activity)


def type_mix_by_segment(spark, base_dir):
    """Window rows and users per segment and transaction type."""
    return cohorts.type_mix_by_segment(window_rows(_parts(spark, base_dir)))


def activity_percentiles(spark, base_dir):
    """Distribution of window transaction rows per user, by segment."""
    parts = _shared_parts(spark, base_dir)
    counts = cohorts.window_activity(parts.activity, parts.config.window_start,
                                     parts.config.window_end) \
        .groupBy("user_id").agg(F.sum("n_rows").cast("bigint").alias("window_rows"))
    return cohorts.activity_percentiles(counts, parts.metrics)


def habit_threshold_sweep(spark, base_dir):
    """Habit rate per segment for minimums 1..10."""
    return cohorts.habit_threshold_sweep(_parts(spark, base_dir).enriched)


def habit_window_sweep(spark, base_dir):
    """Habit rate per segment for window ends 7..90 days."""
    parts = _shared_parts(spark, base_dir)
    return cohorts.habit_window_sweep(parts.activity, parts.metrics)


def habit_source_agreement(spark, base_dir):
    """Computed habit against the source system's habit date."""
    return cohorts.habit_source_agreement(_enriched(_parts(spark, base_dir)))


def duplicate_impact_on_habit(spark, base_dir):
    """Users whose habit flag changes when exact repeat rows count once."""
    onboarding = read_onboarding(spark, base_dir)
    transactions = read_transactions(spark, base_dir)
    parts = MetricsParts(onboarding, transactions)
    once = MetricsParts(onboarding, transactions.distinct(), parts.config)
    rules = parts.config.habit_rules
    recomputed = parts.metrics.select("user_id", "segment", "habito_calc") \
        .join(once.all_measures, "user_id", "left")
    recomputed = fill_measures(recomputed, rules) \
        .withColumn("habito_without_repeats", habit_flag(rules))
    return recomputed.where(F.col("habito_calc") != F.col("habito_without_repeats")).select(
        "user_id", "segment", F.col("habito_calc").alias("habito_with_repeats"),
        "habito_without_repeats")


# --- approximations -------------------------------------------------------

def daily_active_users_approx(spark, base_dir):
    """Estimated distinct active users per transaction date."""
    return approx.daily_active_users_approx(read_transactions(spark, base_dir))


def distinct_users_approx(spark, base_dir):
    """Estimated distinct users per extract."""
    return approx.distinct_users_approx(read_raw_tables(spark, base_dir))


def heavy_hitters_approx(spark, base_dir):
    """Users holding at least 1% of all transaction rows."""
    return approx.heavy_hitters_approx(read_transactions(spark, base_dir))


# --- point in time and incremental upkeep ---------------------------------

def user_metrics_as_of(spark, base_dir, cutoff: _dt.datetime = AS_OF_CUTOFF):
    """Metrics from transactions landed before the cutoff."""
    return incremental.user_metrics_as_of(read_onboarding(spark, base_dir),
                                          read_transactions(spark, base_dir), cutoff)


def metrics_changes_since_cutoff(spark, base_dir, cutoff: _dt.datetime = INCREMENT_CUTOFF):
    """Change feed from the metrics at the cutoff to the metrics now."""
    old = user_metrics_as_of(spark, base_dir, cutoff)
    return incremental.metrics_changes(old, _metrics(spark, base_dir))


def metrics_incremental_upsert(spark, base_dir, cutoff: _dt.datetime = INCREMENT_CUTOFF):
    """Initial load at the cutoff, then one merged increment of later arrivals."""
    location = work_location(spark, "metrics_incremental_upsert")
    transactions = read_transactions(spark, base_dir)
    # Written once, since every increment joins with them.
    incremental.user_attributes(read_onboarding(spark, base_dir)).write.parquet(f"{location}/attributes")
    attributes = spark.read.parquet(f"{location}/attributes")
    table = incremental.MetricsTable(spark, f"{location}/metrics")
    table.apply("before-cutoff", attributes, incremental.landed_before(transactions, cutoff))
    table.apply("since-cutoff", attributes, incremental.landed_since(transactions, cutoff))
    return table.metrics()


def metrics_history(spark, base_dir):
    """Every user's metrics with the dates between which they stood, stored and read back."""
    return _stored(spark, "metrics_history", history.metrics_history(
        read_onboarding(spark, base_dir), read_transactions(spark, base_dir)))


# --- models ---------------------------------------------------------------

def habit_propensity_model(spark, base_dir):
    """Habit propensity scores from the first week's activity and profile."""
    parts = _shared_parts(spark, base_dir)
    scored, _ = models.habit_propensity(parts.metrics, parts.activity,
                                        audit.current_users(read_users(spark, base_dir)))
    return scored


def drop_risk_model(spark, base_dir):
    """Every onboarded user's risk of not returning, from profile and first-day activity."""
    parts = _shared_parts(spark, base_dir)
    scored, _ = models.drop_risk(parts.onboarding, parts.activity,
                                 audit.current_users(read_users(spark, base_dir)))
    return scored


def user_behaviour_clusters(spark, base_dir):
    """K-means behaviour clusters of metrics users."""
    parts = _shared_parts(spark, base_dir)
    return models.behaviour_clusters(parts.metrics, parts.activity)


# --- streaming upkeep ------------------------------------------------------

def metrics_stream_refresh(spark, base_dir):
    """The metrics table kept current by streaming the transaction extract."""
    from onboardkit.streaming import metrics_stream_refresh as run
    return run(spark, base_dir)


def daily_activity_stream(spark, base_dir):
    """Daily activity counters kept current by streaming the transaction extract."""
    from onboardkit.streaming import daily_activity_stream as run
    return run(spark, base_dir)


def habit_reached_stream(spark, base_dir):
    """Habit alerts stamped with the load time of the completing transaction."""
    from onboardkit.streaming import habit_reached_stream as run
    return run(spark, base_dir)

