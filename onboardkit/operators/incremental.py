"""Point-in-time metrics, change feeds and incremental upkeep of the keyed table.

What decides a user's row can be added up: votes per segment, the window's
active days as a bit mask, collections.  The stored table keeps these partial
sums beside the metrics, so an increment of new transactions is reduced on its
own and merged with the stored sums of the users in it.  The log is never read
again, and the rows of other users are neither read back nor rewritten.

Each increment is a folder with rows for its users; the latest row of a user
counts.  The folders' names record which increments were applied, so applying one
again does nothing.  From time to time all current rows are written as a new base.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardkit.config import MetricsConfig
from onboardkit.functions.arms import hash_arm
from onboardkit.operators.habit import (
    habit_flag, merge_partials, partial_column, segments_and_measures, user_day_activity,
    user_segment_partials, with_day_offset,
)
from onboardkit.operators.prepare import dedupe_onboarding, drop_flag, type_onboarding, type_transactions
from onboardkit.plans.metrics import build_user_metrics
from onboardkit.session import folder_names, path_exists, require_checkpoint_dir
from onboardkit.schemas import METRICS, METRICS_VALUE_COLUMNS
from onboardkit.sources.store import conform_metrics


def landed_before(transactions_raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Transactions whose ``loaded_at`` is strictly before the cutoff (UTC)."""
    return transactions_raw.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))


def landed_since(transactions_raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Transactions loaded at or after the cutoff (UTC)."""
    return transactions_raw.where(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp"))


def user_metrics_as_of(onboarding_raw: DataFrame, transactions_raw: DataFrame,
                       cutoff: _dt.datetime, config: MetricsConfig | None = None) -> DataFrame:
    """Metrics as they stood when only transactions landed before ``cutoff`` existed.

    The cutoff filter sits on ``loaded_at`` right above the scan, so it
    reaches Parquet as a pushed filter and row groups past it are skipped.
    """
    return build_user_metrics(onboarding_raw, landed_before(transactions_raw, cutoff), config)


def _null_safe_differs(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    return cond


def metrics_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change feed from ``old`` to ``new`` keyed by user_id: insert, update or delete.

    One full outer join on the key; unchanged users give no row; value
    columns carry the new values (all NULL for deletes).
    """
    joined = old.alias("o").join(new.alias("n"), F.col("o.user_id") == F.col("n.user_id"), "full")
    change = F.when(F.col("o.user_id").isNull(), F.lit("insert")) \
        .when(F.col("n.user_id").isNull(), F.lit("delete")) \
        .when(_null_safe_differs(METRICS_VALUE_COLUMNS), F.lit("update"))
    return joined.select(
        F.coalesce(F.col("n.user_id"), F.col("o.user_id")).alias("user_id"),
        change.alias("change_type"),
        *[F.col(f"n.{c}").alias(c) for c in METRICS_VALUE_COLUMNS]) \
        .where(F.col("change_type").isNotNull())


_NAME = re.compile(r"(\d{9})-(.*)-(increment|base)")


def user_attributes(onboarding_raw: DataFrame, config: MetricsConfig | None = None) -> DataFrame:
    """Per onboarded user what doesn't depend on transactions: first login, arm and flags."""
    cfg = config or MetricsConfig()
    return dedupe_onboarding(type_onboarding(onboarding_raw)).select(
        "user_id", "first_login_dt", hash_arm("user_id", cfg.control_share, cfg.arm_salt).alias("ab_group"),
        drop_flag("return").alias("drop"), "activacion", "setup")


class MetricsTable:
    """The stored per-user metrics, kept current by merging increments.

    ``attributes`` are those of ``user_attributes``; they are taken as fixed for the
    life of the table.  One writer at a time may apply increments.
    """

    #: Increments after which all current rows are written as a new base.
    increments_to_base = 50

    def __init__(self, spark: SparkSession, path: str, config: MetricsConfig | None = None):
        self.spark, self.path, self.config = spark, path, config or MetricsConfig()

    def _parts(self) -> list[tuple[int, str, str]]:
        """Number, name and kind of each part that was written to its end, in order."""
        found = [_NAME.fullmatch(name) for name in folder_names(self.spark, self.path)]
        return sorted((int(m[1]), m[2], m[3]) for m in found
                      if m and path_exists(self.spark, f"{self.path}/{m[0]}/_SUCCESS"))

    def applied(self) -> set[str]:
        """Names of the increments that the table holds."""
        return {name for _, name, kind in self._parts() if kind == "increment"}

    def _schema(self) -> T.StructType:
        partial = [T.StructField("segment", T.IntegerType()), T.StructField("segment_count", T.LongType())]
        partial += [T.StructField(partial_column(i), T.LongType()) for i in range(len(self.config.habit_rules))]
        return T.StructType([*METRICS.fields, T.StructField("parts", T.ArrayType(T.StructType(partial))),
                             T.StructField("part", T.IntegerType())])

    def _rows(self, users: DataFrame | None = None) -> DataFrame:
        """Current rows with their partial sums, of all users or of some."""
        parts = self._parts()
        last_base = max((k for k, part in enumerate(parts) if part[2] == "base"), default=0)
        live = ["/".join((self.path, f"{number:09d}-{name}-{kind}")) for number, name, kind in parts[last_base:]]
        if not live:
            return self.spark.createDataFrame([], self._schema())
        stored = self.spark.read.schema(self._schema()).parquet(*live)
        if users is not None:
            stored = stored.join(users, "user_id", "left_semi")
        if len(live) == 1:
            return stored
        rest = [c for c in stored.columns if c != "user_id"]
        return stored.groupBy("user_id").agg(F.max_by(F.struct(*rest), "part").alias("row")).select("user_id", "row.*")

    def metrics(self) -> DataFrame:
        """The current metrics; a user whose segment vote NULL wins has no row."""
        return conform_metrics(self._rows().where(F.col("segment").isNotNull()))

    def apply(self, name: str, attributes: DataFrame, transactions_raw: DataFrame) -> bool:
        """Merge new transactions under the increment's ``name``; False if it was applied before.

        Only rows of onboarded users with a transaction in the increment are written.
        An increment that was interrupted leaves no complete folder and can be applied
        again.
        """
        parts = self._parts()
        if name in self.applied():
            return False
        cfg = self.config
        number = parts[-1][0] + 1 if parts else 1
        daily = user_day_activity(type_transactions(transactions_raw), cfg.habit_rules)
        activity = with_day_offset(daily.join(attributes.select("user_id", "first_login_dt"), "user_id"))
        merged = user_segment_partials(activity, cfg.habit_rules, cfg.window_start, cfg.window_end)
        if parts:
            # Used twice below: to find the users' stored sums, and to add to them.
            require_checkpoint_dir(self.spark)
            merged = merged.checkpoint(eager=True)
            before = self._rows(merged.select("user_id").distinct()).select("user_id", F.inline("parts"))
            merged = merge_partials(merged.unionByName(before), cfg.habit_rules)
        users = segments_and_measures(merged, cfg.habit_rules, keep_parts=True)
        fresh = attributes.join(users, "user_id").withColumn("habito_calc", habit_flag(cfg.habit_rules))
        self._write(fresh, number, name, "increment")
        if len(parts) - max((k for k, part in enumerate(parts) if part[2] == "base"), default=0) >= self.increments_to_base:
            self._write(self._rows(), number + 1, name, "base")
        return True

    def _write(self, rows: DataFrame, number: int, name: str, kind: str) -> None:
        rows.withColumn("part", F.lit(number)).select(self._schema().fieldNames()) \
            .write.mode("overwrite").parquet(f"{self.path}/{number:09d}-{name}-{kind}")
