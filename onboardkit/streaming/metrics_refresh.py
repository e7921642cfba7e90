"""Streaming upkeep of the per-user metrics table.

Transactions arrive as a stream; the onboarding table is static.  Each
arriving row, however late, updates its user's segment vote and habit.

Every micro-batch is an increment of the keyed metrics table
(``operators.incremental.MetricsTable``): built-in aggregates reduce it to a few
sums per user and segment, which are merged with the stored ones.  The table
thus holds the state per user, and no state store or Python worker is needed.

The stream's checkpoint holds its progress.  A batch that was stopped runs again
under its old number: if the table has it already, nothing is written, so no row
is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from onboardkit.config import MetricsConfig
from onboardkit.operators.incremental import MetricsTable, user_attributes
from onboardkit.session import path_exists, work_location
from onboardkit.sources.raw import read_onboarding
from onboardkit.streaming.source import extract_stream, job_folders, run_until_caught_up


def metrics_table(spark: SparkSession, location: str, config: MetricsConfig | None = None) -> MetricsTable:
    """The keyed metrics table that the refresh job under ``location`` keeps current."""
    return MetricsTable(spark, os.path.join(job_folders(location)["output"], "metrics"), config)


def run_metrics_refresh(spark: SparkSession, stream: DataFrame, onboarding_raw: DataFrame,
                        location: str, config: MetricsConfig | None = None, available_now: bool = True):
    """Keep the metrics table under ``location`` current from ``stream``.

    The onboarding attributes are written once; a restarted run finds them
    and its checkpoint, and continues.
    """
    folders = job_folders(location)
    if not path_exists(spark, os.path.join(folders["static"], "_SUCCESS")):
        user_attributes(onboarding_raw, config).write.mode("overwrite").parquet(folders["static"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        metrics_table(session, location, config).apply(
            f"batch{batch_id}", session.read.parquet(folders["static"]), batch)

    return run_until_caught_up(stream.writeStream.foreachBatch(merge), folders["checkpoint"], available_now)


def metrics_stream_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction extract in ``base_dir`` into a fresh keyed metrics table."""
    location = work_location(spark, "metrics_stream_refresh")
    run_metrics_refresh(spark, extract_stream(spark, base_dir), read_onboarding(spark, base_dir), location)
    return metrics_table(spark, location).metrics()
