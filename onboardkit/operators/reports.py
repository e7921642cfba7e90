"""Funnel, segment, experiment and habit reports over the metrics table.

Every report is an aggregate of the per-user metrics table
(``user_id, segment, ab_group, drop, activacion, setup, habito_calc``).
Grouped reports run as one hash aggregate with map-side partial
aggregation, so only one small row per group and task crosses the
network; the inputs are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.config import (
    CONTROL, HABIT_LABEL_NO, HABIT_LABEL_YES, OUTCOME_ALL, OUTCOME_FILTERS, TREATMENT,
)
from onboardkit.functions.labels import habit_label, segment_label
from onboardkit.functions.rates import kpi_aggregates, kpi_columns, kpi_rates, rate_pct, sum_as_long
from onboardkit.schemas import METRICS_COLUMNS


def with_segment_label(metrics: DataFrame) -> DataFrame:
    """Add ``segment_nombre``: 'Individuals', 'Sellers' or NULL."""
    return metrics.withColumn("segment_nombre", segment_label("segment"))


def kpi_report(metrics: DataFrame, keys=()) -> DataFrame:
    """Size, outcome sums and rates per group of ``keys`` (one row if none).

    Sums count NULL flags as 0 and keep them in the denominator; a group
    whose flags are all NULL has sums 0 and rates 0.
    """
    keys = list(keys)
    grouped = metrics.groupBy(*keys) if keys else metrics
    return grouped.agg(*kpi_aggregates()).withColumns(kpi_rates()).select(*kpi_columns(keys))


def ab_metrics(metrics: DataFrame) -> DataFrame:
    """Outcomes per experiment arm."""
    return kpi_report(metrics, ["ab_group"])


def segment_metrics(metrics: DataFrame) -> DataFrame:
    """Outcomes per segment label; codes other than 1 and 2 are left out."""
    labelled = with_segment_label(metrics).where(F.col("segment_nombre").isNotNull())
    return kpi_report(labelled, ["segment_nombre"])


def segment_ab_metrics(metrics: DataFrame) -> DataFrame:
    """Outcomes per (segment label, arm); unlabelled codes are left out."""
    labelled = with_segment_label(metrics).where(F.col("segment_nombre").isNotNull())
    return kpi_report(labelled, ["segment_nombre", "ab_group"])


def funnel_totals(metrics: DataFrame) -> DataFrame:
    """One row of independent stage counts; zeros on an empty table."""
    return metrics.agg(
        F.count(F.lit(1)).alias("total_users"),
        sum_as_long("activacion").alias("activated_users"),
        sum_as_long("setup").alias("setup_users"),
        sum_as_long("habito_calc").alias("habit_users"))


FUNNEL_STAGES = (
    (1, "registration", "total_users"),
    (2, "activation", "activated_users"),
    (3, "setup", "setup_users"),
    (4, "habit", "habit_users"),
)


def funnel_stages(metrics: DataFrame) -> DataFrame:
    """The four funnel stages with each one's share of registered users."""
    totals = funnel_totals(metrics)
    stack = ", ".join(f"{order}, '{stage}', {col}" for order, stage, col in FUNNEL_STAGES)
    long = totals.selectExpr(
        "total_users AS registered",
        f"stack({len(FUNNEL_STAGES)}, {stack}) AS (stage_order, stage, n_users)")
    return long.select(
        F.col("stage_order").cast("int"), "stage", F.col("n_users").cast("bigint"),
        rate_pct("n_users", "registered").alias("pct_of_initial"))


def ab_differences(metrics: DataFrame) -> DataFrame:
    """Treatment minus control rate per outcome, in points; no row if an arm is missing."""
    per_arm = ab_metrics(metrics)
    rates = ("activation_rate", "setup_rate", "habit_rate", "drop_rate")
    aggs = []
    for arm in (CONTROL, TREATMENT):
        aggs.append(F.count_if(F.col("ab_group") == arm).alias(f"n_{arm}"))
        for r in rates:
            aggs.append(F.max(F.when(F.col("ab_group") == arm, F.col(r))).alias(f"{arm}_{r}"))
    wide = per_arm.agg(*aggs)
    return wide.where((F.col(f"n_{CONTROL}") > 0) & (F.col(f"n_{TREATMENT}") > 0)).select(
        *[(F.col(f"{TREATMENT}_{r}") - F.col(f"{CONTROL}_{r}")).alias(r.replace("_rate", "_diff"))
          for r in rates])


def habit_distribution(metrics: DataFrame) -> DataFrame:
    """Users per habit value with its pie label and share of all rows.

    One pass of conditional counts, then a stack of the (at most three)
    values present; the label always comes from the value itself.
    """
    agg = metrics.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("habito_calc") == 1).alias("n1"),
        F.count_if(F.col("habito_calc") == 0).alias("n0"),
        F.count_if(F.col("habito_calc").isNull()).alias("nn"))
    long = agg.selectExpr(
        "all_rows",
        "stack(3, 1, n1, 0, n0, CAST(NULL AS INT), nn) AS (habito_calc, n_users)")
    return long.where(F.col("n_users") > 0).select(
        F.col("habito_calc").cast("int"), habit_label("habito_calc").alias("label"),
        "n_users", rate_pct("n_users", "all_rows").alias("pct"))


def habit_summary(metrics: DataFrame) -> DataFrame:
    """One row: users with and without a habit and their shares."""
    agg = metrics.agg(F.count(F.lit(1)).alias("n"), sum_as_long("habito_calc").alias("with_habit"))
    return agg.select(
        "with_habit", (F.col("n") - F.col("with_habit")).alias("without_habit"),
        rate_pct("with_habit", "n").alias("with_pct"),
        rate_pct(F.col("n") - F.col("with_habit"), "n").alias("without_pct"))


def habit_by_group(metrics: DataFrame) -> DataFrame:
    """Habit rate per arm; the denominator counts non-NULL habit values."""
    return metrics.groupBy("ab_group").agg(
        sum_as_long("habito_calc").alias("habit_users"),
        F.count("habito_calc").alias("n_users")) \
        .withColumn("habit_rate", rate_pct("habit_users", "n_users"))


def population_overview(metrics: DataFrame) -> DataFrame:
    """One row: Individuals, Sellers, control and treatment users."""
    return metrics.agg(
        F.count_if(F.col("segment") == 1).alias("individuals"),
        F.count_if(F.col("segment") == 2).alias("sellers"),
        F.count_if(F.col("ab_group") == CONTROL).alias("control"),
        F.count_if(F.col("ab_group") == TREATMENT).alias("treatment"))


def segment_distribution(metrics: DataFrame) -> DataFrame:
    """Users per resolved segment code."""
    return metrics.groupBy("segment").agg(F.count(F.lit(1)).alias("n_users"))


def filter_options(metrics: DataFrame) -> DataFrame:
    """Distinct arms and segment labels present (a NULL label included)."""
    labelled = with_segment_label(metrics)
    return labelled.select(
        F.explode(F.array(
            F.struct(F.lit("ab_group").alias("dimension"), F.col("ab_group").alias("value")),
            F.struct(F.lit("segment_nombre").alias("dimension"),
                     F.col("segment_nombre").alias("value")))).alias("o")) \
        .select("o.dimension", "o.value").distinct()


def filter_predicate(ab_group: str | None = None, segment_nombre: str | None = None,
                     outcome: str | None = None) -> F.Column:
    """AND of the drill-down filters; None or 'Todos' disables a filter."""
    cond = F.lit(True)
    if ab_group not in (None, OUTCOME_ALL):
        cond = cond & (F.col("ab_group") == ab_group)
    if segment_nombre not in (None, OUTCOME_ALL):
        cond = cond & (F.col("segment_nombre") == segment_nombre)
    if outcome not in (None, OUTCOME_ALL):
        if outcome not in OUTCOME_FILTERS:
            raise ValueError(f"unknown outcome {outcome!r}; choose from {list(OUTCOME_FILTERS)}")
        column, value = OUTCOME_FILTERS[outcome]
        cond = cond & (F.col(column) == value)
    return F.coalesce(cond, F.lit(False))


EXPORT_COLUMNS = ("user_id", "segment_nombre") + METRICS_COLUMNS[2:]


def filter_users(metrics: DataFrame, ab_group=None, segment_nombre=None,
                 outcome=None) -> DataFrame:
    """Per-user rows matching the drill-down filters, with the segment label."""
    labelled = with_segment_label(metrics)
    return labelled.where(filter_predicate(ab_group, segment_nombre, outcome)) \
        .select(*EXPORT_COLUMNS)


def filter_match_count(metrics: DataFrame, ab_group=None, segment_nombre=None,
                       outcome=None) -> DataFrame:
    """One row: rows the filters keep, and all rows."""
    labelled = with_segment_label(metrics)
    return labelled.agg(
        F.count_if(filter_predicate(ab_group, segment_nombre, outcome)).alias("matched"),
        F.count(F.lit(1)).alias("total"))


def key_audit(metrics: DataFrame) -> DataFrame:
    """One row: rows against distinct user ids."""
    return metrics.agg(F.count(F.lit(1)).alias("n_rows"),
                       F.count_distinct("user_id").alias("n_users"))


def valid_segment_metrics(metrics: DataFrame, valid=(1, 2)) -> DataFrame:
    """Metrics rows of the documented segments only."""
    return metrics.where(F.col("segment").isin(*valid))


def unpivot_numeric(report: DataFrame, view: str, keys=()) -> DataFrame:
    """One row per source row and numeric column: view, group keys, metric, value."""
    numeric = [f.name for f in report.schema.fields
               if f.name not in keys and f.dataType.typeName() in
               ("long", "integer", "double", "float", "short", "decimal")]
    seg = F.col("segment_nombre") if "segment_nombre" in keys else F.lit(None).cast("string")
    arm = F.col("ab_group") if "ab_group" in keys else F.lit(None).cast("string")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
        for c in numeric])).alias("kv")
    return report.select(F.lit(view).alias("view"), seg.alias("segment_nombre"),
                         arm.alias("ab_group"), pairs) \
        .select("view", "segment_nombre", "ab_group", "kv.metric", "kv.value")


def complete_view(metrics: DataFrame) -> DataFrame:
    """Every figure of the complete dashboard view as one long table."""
    parts = [
        unpivot_numeric(population_overview(metrics), "overview"),
        unpivot_numeric(funnel_totals(metrics), "funnel"),
        unpivot_numeric(ab_metrics(metrics), "ab", ("ab_group",)),
        unpivot_numeric(segment_metrics(metrics), "segment", ("segment_nombre",)),
        unpivot_numeric(segment_ab_metrics(metrics), "segment_ab", ("segment_nombre", "ab_group")),
        unpivot_numeric(ab_differences(metrics), "ab_diff"),
        unpivot_numeric(habit_summary(metrics), "habit"),
        unpivot_numeric(key_audit(metrics), "keys"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "ab_differences", "ab_metrics", "complete_view", "filter_match_count", "filter_options",
    "filter_users", "funnel_stages", "funnel_totals", "habit_by_group", "habit_distribution",
    "habit_summary", "key_audit", "kpi_report", "population_overview", "segment_ab_metrics",
    "segment_distribution", "segment_metrics", "valid_segment_metrics", "with_segment_label",
    "HABIT_LABEL_NO", "HABIT_LABEL_YES",
]


CUBE_DIMENSIONS = ("ab_group", "segment_nombre", "country", "acquisition_channel")


def dashboard_cube(metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Outcomes for every combination of arm, segment label, country and channel.

    ``users`` is the current user dimension.  ``grouped_by`` names the dimensions that
    a row is for; the others are NULL in it.  NULL is a value of country and channel;
    rows by segment label leave out users without one.

    Users are summed once, to one row per combination of all four; the cube is
    computed from those few rows.
    """
    wide = with_segment_label(metrics).join(users.select("user_id", "country", "acquisition_channel"), "user_id", "left")
    finest = wide.groupBy(*CUBE_DIMENSIONS).agg(*kpi_aggregates())
    counts = [c for c in finest.columns if c not in CUBE_DIMENSIONS]
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_DIMENSIONS])
    cube = finest.cube(*CUBE_DIMENSIONS).agg(
        names.alias("grouped_by"), F.grouping("segment_nombre").alias("any_segment"), *[F.sum(c).alias(c) for c in counts])
    return cube.where((F.col("any_segment") == 1) | F.col("segment_nombre").isNotNull()) \
        .withColumns(kpi_rates()).select("grouped_by", *kpi_columns(CUBE_DIMENSIONS))
