"""Daily activity counters kept current by streaming.

Per transaction date: rows, collections and distinct active users.  Rows
may land weeks after their date; none is dropped for lateness, and a late
row updates its day's counters.

Two streaming queries share the source, both without a Python step:

* counts -- a streaming aggregation by date (state: one row per date).
  In update mode each micro-batch emits the new totals of the dates it
  touched.
* active users -- ``dropDuplicates`` on (date, user) keeps one state entry
  per active user-day and emits a pair the first time it is seen; each
  micro-batch's new pairs are counted per date.

Each micro-batch's output is written to its own ``batch_id=N`` partition
with overwrite, so a replayed batch rewrites the same files.  The table is
read by folding the partitions: latest totals per date for counts, a sum
of first-seen pairs per date for active users.  The fold reads at most one
row per date and batch, not one per transaction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardkit.config import COLLECTION_TYPES, TRANSACTION_DATE_COLUMN
from onboardkit.functions.dates import parse_date_text
from onboardkit.session import work_location
from onboardkit.streaming.source import extract_stream, job_folders, run_until_caught_up


def _dated(stream: DataFrame) -> DataFrame:
    is_collection = F.coalesce(F.col("type").isin(*COLLECTION_TYPES), F.lit(False))
    return stream.select(
        parse_date_text(TRANSACTION_DATE_COLUMN).alias("activity_date"), "user_id",
        is_collection.alias("is_collection")).where(F.col("activity_date").isNotNull())


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return write


def run_daily_activity(spark: SparkSession, stream: DataFrame, location: str,
                       available_now: bool = True) -> list:
    """Run both counter queries over ``stream``, keeping their state under ``location``.

    Returns the two streaming queries (finished for a catch-up run).
    """
    folders = job_folders(location)
    dated = _dated(stream)
    counts = dated.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_collection").alias("collections"))
    firsts = dated.where(F.col("user_id").isNotNull()) \
        .select("activity_date", "user_id").dropDuplicates(["activity_date", "user_id"])
    queries = [
        (counts.writeStream.outputMode("update")
         .foreachBatch(_batch_writer(os.path.join(folders["output"], "counts"))),
         os.path.join(folders["checkpoint"], "counts")),
        (firsts.writeStream.outputMode("append")
         .foreachBatch(_new_pair_writer(os.path.join(folders["output"], "first_seen"))),
         os.path.join(folders["checkpoint"], "first_seen")),
    ]
    return [run_until_caught_up(w, ck, available_now) for w, ck in queries]


def _new_pair_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("activity_date").agg(F.count(F.lit(1)).alias("new_users")) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))
    return write


def read_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """The counters table: one row per transaction date seen so far."""
    out = job_folders(location)["output"]
    counts = spark.read.schema(
        "activity_date DATE, transactions BIGINT, collections BIGINT, batch_id BIGINT") \
        .parquet(os.path.join(out, "counts"))
    latest = counts.groupBy("activity_date").agg(
        F.max_by(F.struct("transactions", "collections"), "batch_id").alias("t"))
    users = spark.read.schema("activity_date DATE, new_users BIGINT, batch_id BIGINT") \
        .parquet(os.path.join(out, "first_seen")) \
        .groupBy("activity_date").agg(F.sum("new_users").alias("active_users"))
    return latest.join(users, "activity_date", "left").select(
        "activity_date", F.col("t.transactions").alias("transactions"),
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        F.col("t.collections").alias("collections"))


def daily_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transaction extract in ``base_dir`` through the daily counters."""
    location = work_location(spark, "daily_activity_stream")
    stream = extract_stream(spark, base_dir)
    run_daily_activity(spark, stream, location)
    return read_daily_activity(spark, location)
