"""Matching transactions with the user dimension as it was at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from onboardkit.functions.dates import utc_date
from onboardkit.operators.audit import strip_space
from onboardkit.operators.prepare import type_transactions
from onboardkit.operators.skew import join_spread

VERSION_COLUMNS = ("country", "acquisition_channel", "device_os")


def version_intervals(users_raw: DataFrame) -> DataFrame:
    """Which version of each user was in force on which dates (UTC).

    Returns ``user_id``, the version's columns, ``version_updated_at`` and the dates
    ``in_force_from`` to ``in_force_until``, the latter excluded and NULL for the
    current version.  A version replaced on the day it was written was never in force
    at a day's end and is left out.
    """
    daily = users_raw.groupBy("user_id", utc_date("updated_at").alias("in_force_from")).agg(
        F.max(F.struct("updated_at", *VERSION_COLUMNS)).alias("v"))
    until = F.lead("in_force_from").over(Window.partitionBy("user_id").orderBy("in_force_from"))
    return daily.select(
        "user_id", "v.country", F.lower(strip_space(F.col("v.acquisition_channel"))).alias("acquisition_channel"),
        "v.device_os", F.col("v.updated_at").alias("version_updated_at"), "in_force_from", until.alias("in_force_until"))


def with_user_version(transactions_raw: DataFrame, users_raw: DataFrame, **spread) -> DataFrame:
    """Every transaction with its user's country, channel and device as of its date.

    One row per transaction, those without a user, a date or a version included.  A
    date lies in one interval at most, so the join never repeats a transaction;
    ``spread`` goes to the join that deals large users over tasks.
    """
    date = F.col("transaction_dt")
    in_force = (F.col("in_force_from") <= date) & (F.col("in_force_until").isNull() | (date < F.col("in_force_until")))
    joined = join_spread(type_transactions(transactions_raw), version_intervals(users_raw), how="left",
                         condition=in_force, **spread)
    return joined.select("user_id", "transaction_dt", "segment", "type", "loaded_at", *VERSION_COLUMNS, "version_updated_at")
