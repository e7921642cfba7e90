"""Typing, de-duplication and segment resolution.

All steps are keyed by ``user_id`` and compare ids exactly as text (no
trimming or case folding): a padded id is a different user.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardkit.config import ONBOARDING_DATE_COLUMNS, TRANSACTION_DATE_COLUMN
from onboardkit.functions.dates import parse_date_text, parse_dates

# Order that picks one record among a user's repeated registrations:
# earliest login first, then the flags, then the milestone dates.
ONBOARDING_ORDER = ("first_login_dt", "activacion", "setup", "return",
                    "activacion_dt", "setup_dt", "habito_dt")


def type_onboarding(raw: DataFrame) -> DataFrame:
    """Parse the four onboarding date texts; ids and flags unchanged."""
    return parse_dates(raw, ONBOARDING_DATE_COLUMNS)


def ingest_onboarding(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw onboarding rows into typed rows and quarantined rows.

    Rows without a ``user_id`` go to quarantine with their raw values;
    every other row is kept, repeats included.
    """
    kept = type_onboarding(raw.where(F.col("user_id").isNotNull()))
    quarantine = raw.where(F.col("user_id").isNull()) \
        .withColumn("reason", F.lit("null_user_id"))
    return kept, quarantine


def unparseable_date_counts(raw: DataFrame, columns) -> DataFrame:
    """Per column: non-NULL date texts that do not parse to a date."""
    aggs = [F.count_if(F.col(c).isNotNull() & parse_date_text(c).isNull()).alias(c)
            for c in columns]
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, n_rows)")


def _nulls_last_key(columns) -> F.Column:
    """A struct that orders rows ascending by ``columns`` with NULLs last."""
    fields = []
    for c in columns:
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def dedupe_onboarding(typed: DataFrame, order=ONBOARDING_ORDER) -> DataFrame:
    """One record per non-NULL ``user_id``: the least by ``order``, NULLs last.

    A grouped ``min`` over an ordering struct keeps the plan to one shuffle
    with map-side partial aggregation, so a user repeated many times is
    reduced before the exchange.  Rows equal in every ordering column give
    the same output, so the choice is deterministic.
    """
    columns = [c for c in typed.columns if c != "user_id"]
    order = list(order) + [c for c in columns if c not in order]
    best = typed.where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.min(_nulls_last_key(order)).alias("best"))
    return best.select("user_id", *[F.col("best")[c].alias(c) for c in columns])


def type_transactions(raw: DataFrame) -> DataFrame:
    """Parse ``transaction_dt``; every other column unchanged."""
    return raw.withColumn(TRANSACTION_DATE_COLUMN, parse_date_text(TRANSACTION_DATE_COLUMN))


def ingest_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into usable typed rows and quarantined rows.

    Quarantine keeps the raw values with a reason: ``null_user_id`` or
    ``bad_date`` (date text missing or not a real date).
    """
    parsed = raw.withColumn("_dt", parse_date_text(TRANSACTION_DATE_COLUMN))
    reason = F.when(F.col("user_id").isNull(), F.lit("null_user_id")) \
        .when(F.col("_dt").isNull(), F.lit("bad_date"))
    kept = parsed.where(reason.isNull()) \
        .withColumn(TRANSACTION_DATE_COLUMN, F.col("_dt")).drop("_dt")
    quarantine = parsed.where(reason.isNotNull()).withColumn("reason", reason).drop("_dt")
    return kept, quarantine


def segment_votes(transactions: DataFrame) -> DataFrame:
    """Rows per (user_id, segment); NULL id and NULL segment are groups too."""
    return transactions.groupBy("user_id", "segment") \
        .agg(F.count(F.lit(1)).alias("segment_count"))


def winning_segment(votes: DataFrame, count_col: str = "segment_count") -> DataFrame:
    """Per user the segment with most rows; ties to the lowest code, NULL last.

    ``min`` over (-count, segment is NULL, segment) orders by count
    descending, then codes before NULL, then code ascending.  NULL wins only
    when it has strictly more rows than every code.
    """
    key = F.struct((-F.col(count_col)).alias("neg"), F.col("segment").isNull().alias("nul"),
                   F.col("segment").alias("segment"), F.col(count_col).alias("n"))
    return votes.groupBy("user_id").agg(F.min(key).alias("w")) \
        .select("user_id", F.col("w.segment").alias("segment"),
                F.col("w.n").alias("segment_count"))


def resolve_segments(transactions: DataFrame) -> DataFrame:
    """Each non-NULL transacting user's most frequent segment (may be NULL)."""
    votes = segment_votes(transactions.where(F.col("user_id").isNotNull()))
    return winning_segment(votes).select("user_id", "segment")


def segment_changes(transactions: DataFrame, earlier: _dt.datetime, later: _dt.datetime) -> DataFrame:
    """Users whose resolved segment differs between two load times.

    ``earlier`` is not after ``later``; each segment comes from the rows loaded
    strictly before its time.  Users without rows before ``earlier`` are new and
    left out.  Both votes are counted in one pass over the log.
    """
    loaded_before = {name: F.col("loaded_at") < F.lit(at).cast("timestamp")
                     for name, at in (("before", earlier), ("after", later))}
    votes = transactions.where(F.col("user_id").isNotNull() & loaded_before["after"]) \
        .groupBy("user_id", "segment").agg(F.count_if(loaded_before["before"]).alias("before"),
                                           F.count(F.lit(1)).alias("after"))

    def winner(count: str) -> F.Column:
        key = F.struct((-F.col(count)).alias("neg"), F.col("segment").isNull().alias("nul"), "segment")
        return F.min(F.when(F.col(count) > 0, key))

    return votes.groupBy("user_id").agg(winner("before").alias("old"), winner("after").alias("new")) \
        .where(F.col("old").isNotNull() & ~F.col("old.segment").eqNullSafe(F.col("new.segment"))) \
        .select("user_id", F.col("old.segment").alias("segment_before"), F.col("new.segment").alias("segment_after"))


def flags_from_dates(onboarding: DataFrame) -> DataFrame:
    """Activation and setup flags defined by their milestone dates (never NULL)."""
    return onboarding.select(
        "user_id",
        F.col("activacion_dt").isNotNull().cast("int").alias("activacion"),
        F.col("setup_dt").isNotNull().cast("int").alias("setup"))


def drop_flag(col: str = "return") -> F.Column:
    """1 when the user did not return (return = 0), else 0; NULL gives 0."""
    return F.when(F.col(col) == 0, F.lit(1)).otherwise(F.lit(0))
