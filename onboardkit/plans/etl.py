"""The batch side: ingest jobs, the nightly metrics job and readers of its output.

The nightly job reads the three extracts with declared schemas, logs the
input audits, builds the metrics plan once, writes it as the keyed table
(full refresh) and a CSV copy, and computes its reports from the stored
table, so the metrics plan runs exactly once per job.  Any write error
propagates and fails the run.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from onboardkit.config import ONBOARDING_DATE_COLUMNS, ONBOARDING_TABLE, TRANSACTIONS_TABLE, USERS_TABLE
from onboardkit.operators import audit, experiment, reports
from onboardkit.operators.prepare import (
    ingest_onboarding, ingest_transactions, unparseable_date_counts,
)
from onboardkit.plans.metrics import MetricsParts
from onboardkit.schemas import METRICS
from onboardkit.session import work_location
from onboardkit.sources.raw import read_extract, read_onboarding, read_raw_tables, read_transactions
from onboardkit.sources.store import (
    export_users, read_metrics, table_status, write_csv, write_metrics,
)

log = logging.getLogger("onboardkit.etl")


def _log_rows(title: str, df: DataFrame) -> None:
    """Log a small audit result (a handful of aggregated rows)."""
    rows = [r.asDict() for r in df.collect()]
    log.info("%s: %s", title, rows)


@dataclass
class EtlResult:
    """What the nightly job stored and reported."""

    metrics_path: str
    csv_path: str
    metrics: DataFrame
    ab_metrics: DataFrame
    funnel_totals: DataFrame


def run_etl(spark: SparkSession, base_dir: str, out_dir: str, fmt: str = "parquet",
            log_audits: bool = True) -> EtlResult:
    """Load, audit, build, store and report the onboarding metrics.

    ``out_dir`` receives ``metrics`` (the keyed table, replaced as a whole)
    and ``metrics_csv`` (the CSV copy with a header).  Running twice on the
    same input leaves the same table and folder.
    """
    tables = read_raw_tables(spark, base_dir, fmt)
    onboarding, transactions = tables[ONBOARDING_TABLE], tables[TRANSACTIONS_TABLE]
    parts = MetricsParts(onboarding, transactions)
    if log_audits:
        _log_rows("onboarding and transactions", audit.load_profile(onboarding, transactions))
        _log_rows("user dimension", audit.extract_profile({USERS_TABLE: tables[USERS_TABLE]}))
        _log_rows("arm sizes before the segment filter",
                  experiment.ab_distribution(experiment.ab_assignment(onboarding)))
    metrics_path = os.path.join(out_dir, "metrics")
    csv_path = os.path.join(out_dir, "metrics_csv")
    write_metrics(parts.metrics, metrics_path)
    stored = read_metrics(spark, metrics_path)
    write_csv(stored, csv_path)
    if log_audits:
        _log_rows("segment filter", audit.segment_filter_audit(onboarding, stored))
    return EtlResult(metrics_path, csv_path, stored, reports.ab_metrics(stored),
                     reports.funnel_totals(stored))


def onboarding_metrics_etl(spark, base_dir):
    """Run the nightly job into a fresh folder and return the stored metrics."""
    return run_etl(spark, base_dir, work_location(spark, "onboarding_metrics_etl")).metrics


def metrics_store_status(spark, base_dir):
    """Row count and status of the table the nightly job stored."""
    result = run_etl(spark, base_dir, work_location(spark, "metrics_store_status"),
                     log_audits=False)
    return table_status(read_metrics(spark, result.metrics_path))


def dashboard_view(stored: DataFrame) -> DataFrame:
    """The complete dashboard view of a stored table; no rows when it is empty."""
    if stored.isEmpty():
        log.warning("metrics table status: empty")
        return stored.sparkSession.createDataFrame(
            [], "view string, segment_nombre string, ab_group string, metric string, value double")
    return reports.complete_view(stored)


def dashboard_complete_view(spark, base_dir):
    """Every figure of the complete dashboard view, from the stored metrics."""
    result = run_etl(spark, base_dir, work_location(spark, "dashboard_complete_view"),
                     log_audits=False)
    return dashboard_view(read_metrics(spark, result.metrics_path))


def filtered_export(spark: SparkSession, metrics: DataFrame, out_dir: str,
                    ab_group=None, segment_nombre=None, outcome=None,
                    now: _dt.datetime | None = None) -> tuple[str, DataFrame, DataFrame]:
    """Export drill-down rows as a time-stamped CSV; return path, rows and counts."""
    rows = reports.filter_users(metrics, ab_group, segment_nombre, outcome)
    path = export_users(rows, out_dir, now)
    counts = reports.filter_match_count(metrics, ab_group, segment_nombre, outcome)
    _log_rows("drill-down matches", counts)
    exported = read_extract(spark, path, rows.schema, "csv")
    return path, exported, counts


def filtered_user_export(spark, base_dir):
    """Rows of treatment Sellers with a habit, exported as a stamped CSV."""
    location = work_location(spark, "filtered_user_export")
    # Stored once: the export and its counts would each build the metrics anew.
    write_metrics(MetricsParts(read_onboarding(spark, base_dir), read_transactions(spark, base_dir)).metrics,
                  os.path.join(location, "metrics"))
    metrics = read_metrics(spark, os.path.join(location, "metrics"))
    _, exported, _ = filtered_export(spark, metrics, location,
                                     ab_group="treatment", segment_nombre="Sellers",
                                     outcome="Con Hábito")
    return exported


def land_transactions(spark: SparkSession, base_dir: str, out_dir: str,
                      fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Write the typed transactions and the quarantine; return both, read back."""
    kept, quarantine = ingest_transactions(read_transactions(spark, base_dir, fmt))
    kept.write.mode("overwrite").parquet(os.path.join(out_dir, "transactions"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "transactions_quarantine"))
    return (spark.read.parquet(os.path.join(out_dir, "transactions")),
            spark.read.parquet(os.path.join(out_dir, "transactions_quarantine")))


def land_onboarding(spark: SparkSession, base_dir: str, out_dir: str,
                    fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Write the typed onboarding rows and the quarantine; log unparseable dates."""
    raw = read_onboarding(spark, base_dir, fmt)
    _log_rows("unparseable onboarding dates", unparseable_date_counts(raw, ONBOARDING_DATE_COLUMNS))
    kept, quarantine = ingest_onboarding(raw)
    kept.write.mode("overwrite").parquet(os.path.join(out_dir, "onboarding"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "onboarding_quarantine"))
    return (spark.read.parquet(os.path.join(out_dir, "onboarding")),
            spark.read.parquet(os.path.join(out_dir, "onboarding_quarantine")))


def transactions_ingest(spark, base_dir):
    """Typed transaction table, unusable rows quarantined."""
    kept, _ = land_transactions(spark, base_dir, work_location(spark, "transactions_ingest"))
    return kept


def onboarding_ingest(spark, base_dir):
    """Typed onboarding table, rows without an id quarantined."""
    kept, _ = land_onboarding(spark, base_dir, work_location(spark, "onboarding_ingest"))
    return kept


__all__ = ["EtlResult", "METRICS", "dashboard_view", "filtered_export", "land_onboarding",
           "land_transactions", "run_etl"]
