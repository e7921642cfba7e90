"""Streaming alert when a user first meets the habit rule.

Each metrics user's segment and first login are fixed (resolved over the
whole table).  The alert is stamped with the ``loaded_at`` of the row that
completed the rule, that is the smallest L at which the user's counted window
rows loaded at or before L meet the rule.

What can still decide that moment is little: the earliest load of each active
day, or the few earliest loads of counted rows.  Built-in aggregates reduce each
micro-batch to these marks, so a user with millions of rows leaves a handful.
The marks are stored per batch and added to those of earlier batches; a user
whose marks meet the rule gets an alert, and their later rows are ignored.

Marks and alerts are written to a folder per batch and read from earlier batches
only.  A batch that was stopped thus writes the same rows again when it is
repeated, and each alert is emitted once.  Every ``BATCHES_TO_BASE`` batches the
marks of all users without an alert are written together, and older ones are no
longer read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from onboardkit.config import MetricsConfig, TRANSACTION_DATE_COLUMN
from onboardkit.functions.dates import days_between, parse_date_text
from onboardkit.operators.habit import rule_row_filter
from onboardkit.operators.skew import join_spread
from onboardkit.plans.metrics import MetricsParts
from onboardkit.session import work_location
from onboardkit.sources.raw import read_onboarding, read_transactions
from onboardkit.streaming.source import extract_stream, job_folders, run_until_caught_up

ALERT = "user_id string, segment int, reached_loaded_at timestamp"
MARK = "user_id string, segment int, diff_days int, loaded_at timestamp, n long"
BATCHES_TO_BASE = 50


def _by_load() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(F.col("loaded_at").asc_nulls_last(), "diff_days")


def counted_rows(transactions: DataFrame, users: DataFrame, config: MetricsConfig) -> DataFrame:
    """Window rows each user's rule counts, as marks of one row each."""
    dated = transactions.where(F.col("user_id").isNotNull()).select(
        "user_id", "type", "loaded_at", parse_date_text(TRANSACTION_DATE_COLUMN).alias("transaction_dt"))
    joined = join_spread(dated, users.select("user_id", "segment", "first_login_dt"))
    counts = F.lit(False)
    for rule in config.habit_rules:
        counts = counts | ((F.col("segment") == rule.segment) & rule_row_filter(rule))
    offset = days_between("transaction_dt", "first_login_dt").cast("int")
    return joined.where(counts).select(
        "user_id", "segment", offset.alias("diff_days"), "loaded_at", F.lit(1).cast("long").alias("n")) \
        .where(F.col("diff_days").between(config.window_start, config.window_end))


def earliest_marks(marks: DataFrame, rules) -> DataFrame:
    """The marks that can still decide when a user meets the rule.

    A day counts once, by its earliest load; counted rows loaded at the same moment
    are one mark with their number.  Of these, the earliest few are kept per user, as
    many as the largest rule needs.  Marks without a load time come last.
    """
    by_day = F.col("segment").isin([r.segment for r in rules if r.measure == "active_days"])
    grouped = marks.groupBy(
        "user_id", "segment", F.when(by_day, F.col("diff_days")).alias("day"),
        F.when(~by_day, F.col("loaded_at")).alias("moment")).agg(
        F.min("loaded_at").alias("loaded_at"), F.sum("n").alias("n"))
    most = max(int(r.minimum) for r in rules)
    return grouped.select("user_id", "segment", F.col("day").alias("diff_days"), "loaded_at",
                          F.when(by_day, 1).otherwise(F.col("n")).cast("long").alias("n")) \
        .withColumn("place", F.row_number().over(_by_load())).where(F.col("place") <= most).drop("place")


def _needed(rules) -> Column:
    need = F.lit(None)
    for rule in rules:
        need = F.when(F.col("segment") == rule.segment, F.lit(int(rule.minimum))).otherwise(need)
    return need


def reached(marks: DataFrame, rules) -> DataFrame:
    """Users whose marks meet their rule, with the load time that completed it."""
    so_far = F.sum("n").over(_by_load().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return earliest_marks(marks, rules).withColumn("so_far", so_far).where(F.col("so_far") >= _needed(rules)) \
        .groupBy("user_id", "segment").agg(F.min("loaded_at").alias("reached_loaded_at"))


class HabitAlerts:
    """Marks and alerts of one job, in a folder per batch."""

    def __init__(self, spark: SparkSession, location: str, config: MetricsConfig):
        self.spark, self.rules, self.config = spark, config.habit_rules, config
        self.marks, self.alerts = (os.path.join(job_folders(location)["output"], name) for name in ("marks", "alerts"))

    def _marks(self, first: int, end: int) -> DataFrame:
        folders = [f"{self.marks}/batch_id={k}" for k in range(first, end)]
        return self.spark.read.schema(MARK).parquet(*folders)

    def sent(self, before: int | None = None) -> DataFrame:
        """Alerts of all batches, or of those before one."""
        alerts = self.spark.read.schema(f"{ALERT}, batch_id long").parquet(self.alerts)
        return (alerts if before is None else alerts.where(F.col("batch_id") < before)).drop("batch_id")

    def apply(self, transactions: DataFrame, users: DataFrame, batch_id: int) -> None:
        """Store what a batch adds, then alert the users who now meet their rule."""
        base = batch_id - batch_id % BATCHES_TO_BASE
        fresh = counted_rows(transactions, users, self.config)
        if batch_id and batch_id == base:
            fresh = fresh.unionByName(self._marks(base - BATCHES_TO_BASE, base))
        if batch_id:
            fresh = fresh.join(self.sent(before=batch_id), "user_id", "left_anti")
        earliest_marks(fresh, self.rules).write.mode("overwrite").parquet(f"{self.marks}/batch_id={batch_id}")
        touched = self._marks(batch_id, batch_id + 1)
        known = touched
        if batch_id > base:
            known = known.unionByName(
                self._marks(base, batch_id).join(touched.select("user_id").distinct(), "user_id", "left_semi"))
        reached(known, self.rules).write.mode("overwrite").parquet(f"{self.alerts}/batch_id={batch_id}")


def run_habit_alerts(spark: SparkSession, stream: DataFrame, users: DataFrame, location: str,
                     config: MetricsConfig | None = None, available_now: bool = True):
    """Emit habit alerts for ``users`` (user_id, segment, first_login_dt) from ``stream``."""
    cfg = config or MetricsConfig()

    def alert(batch: DataFrame, batch_id: int) -> None:
        HabitAlerts(batch.sparkSession, location, cfg).apply(batch, users, batch_id)

    return run_until_caught_up(stream.writeStream.foreachBatch(alert), job_folders(location)["checkpoint"],
                               available_now)


def read_alerts(spark: SparkSession, location: str, config: MetricsConfig | None = None) -> DataFrame:
    """Alerts emitted so far."""
    return HabitAlerts(spark, location, config or MetricsConfig()).sent()


def habit_reached_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction extract in ``base_dir`` through the habit alert."""
    location = work_location(spark, "habit_reached_stream")
    parts = MetricsParts(read_onboarding(spark, base_dir), read_transactions(spark, base_dir))
    users_path = job_folders(location)["static"]
    # The segments are resolved over the whole table once, in batch, and
    # written as the stream's static side.
    parts.enriched.where(F.col("segment").isin(*[r.segment for r in parts.config.habit_rules])) \
        .select("user_id", "segment", "first_login_dt").write.mode("overwrite").parquet(users_path)
    stream = extract_stream(spark, base_dir)
    run_habit_alerts(spark, stream, spark.read.parquet(users_path), location, parts.config)
    return read_alerts(spark, location)
