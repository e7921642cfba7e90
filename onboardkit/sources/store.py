"""The stored metrics table and CSV copies.

The metrics table is keyed by ``user_id``.  Writes are a full refresh: one
overwrite of the whole table, so a second run leaves no stale row, and any
write error propagates and fails the job.  The target is either a path (any
Spark file format, Parquet by default) or a catalog table name.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardkit.schemas import METRICS
from onboardkit.sources.raw import CSV_WRITE_OPTIONS, conform, read_csv


def conform_metrics(df: DataFrame) -> DataFrame:
    """Cast the metrics columns to the table's types by name, NULLs kept."""
    return conform(df, METRICS)


def write_metrics(metrics: DataFrame, target: str, fmt: str = "parquet",
                  options: dict | None = None, as_table: bool = False,
                  partition_by: tuple[str, ...] = ()) -> None:
    """Replace the stored metrics with ``metrics`` (full refresh, keyed by user_id)."""
    writer = conform_metrics(metrics).write.mode("overwrite").format(fmt) \
        .options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def read_metrics(spark: SparkSession, target: str, fmt: str = "parquet",
                 options: dict | None = None, as_table: bool = False) -> DataFrame:
    """Read the stored metrics with the declared schema; missing tables raise."""
    if as_table:
        df = spark.table(target)
    elif fmt == "csv":
        df = read_csv(spark, target, options)
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(target)
    return conform_metrics(df)


def table_status(metrics: DataFrame) -> DataFrame:
    """One row: stored row count and 'ok' when populated, 'empty' otherwise."""
    return metrics.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows",
        F.when(F.col("total_rows") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row (one part file per task).

    Every value can be read back exactly with ``read_csv``; only a row whose one
    and only column is NULL would be an empty line, which readers skip.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def stamp(now: _dt.datetime | None = None) -> str:
    """Run-time stamp used in export names: yyyyMMdd_HHmmss."""
    return (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")


def export_users(rows: DataFrame, out_dir: str, now: _dt.datetime | None = None,
                 prefix: str = "filtered_users") -> str:
    """Write drill-down rows as a CSV folder named by run time; return its path."""
    path = os.path.join(out_dir, f"{prefix}_{stamp(now)}")
    write_csv(rows, path)
    return path
