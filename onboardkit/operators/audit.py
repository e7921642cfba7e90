"""Input audits and data-quality checks of the raw extracts.

User ids compare exactly as text everywhere (a padded id is another
user).  Every audit is a handful of aggregates; set differences are
anti-joins over distinct id sets, so each side is reduced with map-side
partial aggregation before it is shuffled, and a hot user id contributes
one row per task, not one per transaction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardkit.config import ONBOARDING_DATE_COLUMNS, TRANSACTION_DATE_COLUMN
from onboardkit.functions.dates import parse_date_text
from onboardkit.functions.rates import rate_pct

USER_ID_DIGITS = 13


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def input_row_counts(tables: dict) -> DataFrame:
    """Row count of each extract (``tables`` maps name -> DataFrame)."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("dataset"), "n_rows")
                   for name, df in tables.items()])


def distinct_user_counts(tables: dict) -> DataFrame:
    """Distinct user ids per extract, a NULL id counting as one more value."""
    return _union([
        df.agg(F.count_distinct("user_id").alias("d"),
               F.max(F.col("user_id").isNull().cast("int")).alias("has_null"))
        .select(F.lit(name).alias("dataset"),
                (F.col("d") + F.coalesce(F.col("has_null"), F.lit(0))).cast("bigint").alias("n_users"))
        for name, df in tables.items()])


def extract_profile(tables: dict) -> DataFrame:
    """Rows and distinct user ids per extract in one aggregate pass each.

    ``n_rows`` is ``input_row_counts``' figure and ``n_users``
    ``distinct_user_counts``' (a NULL id counting as one more value).
    """
    return _union([
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("d"),
               F.max(F.col("user_id").isNull().cast("int")).alias("has_null"))
        .select(F.lit(name).alias("dataset"), F.col("n_rows"),
                (F.col("d") + F.coalesce(F.col("has_null"), F.lit(0))).cast("bigint").alias("n_users"))
        for name, df in tables.items()])


def load_profile(onboarding: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rows and distinct ids of both extracts, and onboarded ids without transactions.

    One row.  Each extract is scanned once and reduced to a count per user
    before the two meet.  A NULL id counts as one more id, which matches nothing.
    """
    per_user = [df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
                for name, df in (("onboarded", onboarding), ("transacted", transactions))]
    return per_user[0].join(per_user[1], "user_id", "full").agg(
        F.coalesce(F.sum("onboarded"), F.lit(0)).alias("onboarding_rows"),
        F.count("onboarded").alias("onboarding_users"),
        F.coalesce(F.sum("transacted"), F.lit(0)).alias("transaction_rows"),
        F.count("transacted").alias("transaction_users"),
        F.count_if(F.col("transacted").isNull()).alias("users_without_transactions"))


def distinct_ids(df: DataFrame) -> DataFrame:
    """Distinct non-NULL user ids."""
    return df.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def users_without_transactions(onboarding: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct onboarding ids with no exactly equal transaction id (NULL kept once)."""
    ids = onboarding.select("user_id").distinct()
    return ids.join(distinct_ids(transactions), "user_id", "left_anti")


def segment_filter_audit(onboarding: DataFrame, metrics: DataFrame) -> DataFrame:
    """Onboarded users before and after the segment requirement."""
    before = distinct_ids(onboarding).agg(F.count(F.lit(1)).alias("total_before"))
    after = metrics.agg(F.count(F.lit(1)).alias("total_after"))
    return before.select("total_before", after.scalar().alias("total_after")) \
        .withColumn("filtered_out", F.col("total_before") - F.col("total_after"))


def integrity_report(onboarding: DataFrame, users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct ids present in one extract and missing from another."""
    ob, us, tx = distinct_ids(onboarding), distinct_ids(users), distinct_ids(transactions)
    relations = (
        ("transactions_not_onboarded", tx, ob),
        ("onboarded_not_in_users", ob, us),
        ("onboarded_without_transactions", ob, tx),
        ("users_not_onboarded", us, ob),
    )
    return _union([
        left.join(right, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_users"))
        .select(F.lit(name).alias("relation"), "orphan_users")
        for name, left, right in relations])


DATE_TEXT_COLUMNS = {
    "lk_onboarding": ONBOARDING_DATE_COLUMNS,
    "bt_users_transactions": (TRANSACTION_DATE_COLUMN,),
}


def quality_report(tables: dict, date_columns: dict | None = None) -> DataFrame:
    """Missing values, unparseable dates, repeated keys and repeated rows per extract.

    Each extract is grouped by all its columns with a row
    count (map-side partial aggregation collapses copies before the
    shuffle).  Rows of a group are identical, so missing values and bad
    dates are count-weighted sums over the groups and repeated rows are the
    sum of ``count - 1``.  Repeated keys come from counts per ``user_id``,
    which read and shuffle that column alone.
    """
    date_columns = DATE_TEXT_COLUMNS if date_columns is None else date_columns
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        copies = F.col("_copies")
        aggs, rows = [], []
        for c in df.columns:
            aggs.append(F.sum(F.when(F.col(c).isNull(), copies)).alias(f"null__{c}"))
            rows.append(("null", c, f"null__{c}"))
        for c in date_columns.get(name, ()):
            bad = F.col(c).isNotNull() & parse_date_text(c).isNull()
            aggs.append(F.sum(F.when(bad, copies)).alias(f"bad__{c}"))
            rows.append(("bad_date", c, f"bad__{c}"))
        aggs.append(F.sum(copies - 1).alias("reprow"))
        rows.append(("repeated_row", "*", "reprow"))
        stack = ", ".join(f"'{check}', '{col}', CAST(coalesce(`{alias}`, 0) AS BIGINT)"
                          for check, col, alias in rows)
        parts.append(groups.agg(*aggs).selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(rows)}, {stack}) AS (check_name, column_name, n_rows)"))
        if "user_id" in df.columns:
            per_key = df.where(F.col("user_id").isNotNull()) \
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            parts.append(per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))
                                     .cast("bigint").alias("n_rows")).select(
                F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                F.lit("user_id").alias("column_name"), "n_rows"))
    return _union(parts)


def strip_space(col: F.Column) -> F.Column:
    """The text without leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def id_format_audit(tables: dict, onboarding: DataFrame) -> DataFrame:
    """Missing, padded and malformed ids per extract, and padded ids matching once trimmed."""
    onboarded = distinct_ids(onboarding).withColumnRenamed("user_id", "trimmed")
    parts = []
    for name, df in tables.items():
        uid = F.col("user_id")
        trimmed = strip_space(uid)
        padded = uid.isNotNull() & (trimmed != uid)
        malformed = uid.isNotNull() & ~trimmed.rlike(f"^[0-9]{{{USER_ID_DIGITS}}}$")
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(uid.isNull()).alias("null_ids"),
            F.count_if(padded).alias("padded_ids"),
            F.count_if(malformed).alias("malformed_ids"))
        matching = df.where(padded).select(trimmed.alias("trimmed")) \
            .join(onboarded, "trimmed", "left_semi").agg(F.count(F.lit(1)))
        parts.append(counts.select(F.lit(name).alias("table_name"), "*",
                                   matching.scalar().alias("padded_matching")))
    return _union(parts)


def duplicate_transaction_audit(transactions: DataFrame) -> DataFrame:
    """Exact repeats in the transaction log (all columns equal, NULL equal NULL)."""
    cols = transactions.columns
    per_row = transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct(F.when(F.col("copies") > 1, F.col("user_id"))).alias("users_with_repeats")) \
        .select(F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"), "n_distinct_rows",
                (F.coalesce("n_rows", F.lit(0).cast("bigint")) - F.col("n_distinct_rows"))
                .alias("n_repeat_rows"), "users_with_repeats")


def late_arrival_report(transactions_raw: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Per UTC load day: rows, late rows, undated rows and the largest lateness."""
    load_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    lateness = F.datediff(load_date, parse_date_text(TRANSACTION_DATE_COLUMN))
    return transactions_raw.select(load_date.alias("load_date"), lateness.alias("lateness")) \
        .groupBy("load_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lateness") > late_after_days).alias("late_rows"),
            F.count_if(F.col("lateness").isNull()).alias("undated_rows"),
            F.max("lateness").cast("int").alias("max_lateness_days"))


def onboarding_conflicts(onboarding_raw: DataFrame) -> DataFrame:
    """Users with several onboarding rows and whether those rows disagree."""
    version = F.struct(*[F.col(c) for c in onboarding_raw.columns])
    return onboarding_raw.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(version).alias("n_versions")) \
        .where(F.col("n_rows") >= 2) \
        .withColumn("conflicting", F.col("n_versions") > 1)


MILESTONES = (("activation", "activacion", "activacion_dt"), ("setup", "setup", "setup_dt"))


def flag_date_consistency(onboarding: DataFrame) -> DataFrame:
    """Per milestone: users by (flag value, date present)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("milestone"), F.col(flag).cast("int").alias("flag"),
                 F.col(date).isNotNull().alias("has_date"))
        for name, flag, date in MILESTONES])).alias("m")
    return onboarding.select(pairs).select("m.*") \
        .groupBy("milestone", "flag", "has_date").agg(F.count(F.lit(1)).alias("n_users"))


def milestone_order_check(onboarding: DataFrame) -> DataFrame:
    """Counts of records whose milestone dates are out of order."""
    def before(a, b):
        return F.count_if(F.col(a) < F.col(b))
    return onboarding.agg(
        F.count(F.lit(1)).alias("n_users"),
        before("activacion_dt", "first_login_dt").alias("activation_before_login"),
        before("setup_dt", "first_login_dt").alias("setup_before_login"),
        before("setup_dt", "activacion_dt").alias("setup_before_activation"),
        before("habito_dt", "first_login_dt").alias("habit_before_login"))


def mixed_segment_users(votes: DataFrame) -> DataFrame:
    """Users with at least two distinct segment codes and their winner's share.

    ``votes`` is (user_id, segment, segment_count) with non-NULL ids.
    """
    key = F.struct((-F.col("segment_count")).alias("neg"), F.col("segment").isNull().alias("nul"),
                   F.col("segment").alias("segment"), F.col("segment_count").alias("n"))
    per_user = votes.groupBy("user_id").agg(
        F.sum("segment_count").cast("bigint").alias("n_rows"),
        F.count("segment").cast("int").alias("n_segment_codes"),
        F.min(key).alias("w"))
    return per_user.where(F.col("n_segment_codes") >= 2).select(
        "user_id", "n_rows", "n_segment_codes", F.col("w.segment").alias("top_segment"),
        (F.col("w.n") / F.col("n_rows")).alias("top_share"))


def top_transactors(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most rows (ties by id) and their share of all rows."""
    total = transactions.agg(F.count(F.lit(1))).scalar()
    per_user = transactions.where(F.col("user_id").isNotNull()) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    top = per_user.orderBy(F.desc("n_rows"), F.asc("user_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_rows"), F.asc("user_id"))))
    return ranked.select(F.col("rank").cast("int"), "user_id", "n_rows",
                         rate_pct(F.col("n_rows"), total).alias("share_pct"))


def current_users(users_raw: DataFrame) -> DataFrame:
    """Latest version of each user in the change-tracked dimension.

    Rows equal in (user_id, updated_at) are copies, so the greatest
    ``updated_at`` picks one row; a grouped ``max`` over a struct led by it
    keeps the plan to one shuffle with partial aggregation.
    """
    rest = [c for c in users_raw.columns if c not in ("user_id", "updated_at")]
    latest = users_raw.groupBy("user_id").agg(
        F.max(F.struct("updated_at", *rest)).alias("v"))
    return latest.select("user_id", *[F.col(f"v.{c}").alias(c) for c in rest],
                         F.col("v.updated_at").alias("updated_at")) \
        .withColumn("acquisition_channel", F.lower(strip_space(F.col("acquisition_channel")))) \
        .select(*users_raw.columns)
