"""The transaction log as a stream, and helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from onboardkit.config import TRANSACTIONS_TABLE
from onboardkit.schemas import TRANSACTIONS_RAW
from onboardkit.session import is_folder


def transaction_stream(spark: SparkSession, folder: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None,
                       file_pattern: str | None = None) -> DataFrame:
    """Read the transaction files landing in ``folder`` as a stream.

    The schema is declared, never inferred.  Files are taken oldest first;
    ``max_files_per_trigger`` bounds how many files one micro-batch reads,
    and ``file_pattern`` (a glob on file names) picks the log's files in a
    folder shared with other extracts.
    """
    reader = spark.readStream.schema(TRANSACTIONS_RAW).format(fmt)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def extract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction extract of an extracts folder, read as a stream.

    The extract may be one file or a folder of part files.
    """
    name = f"{TRANSACTIONS_TABLE}.parquet"
    if is_folder(spark, f"{base_dir}/{name}"):
        return transaction_stream(spark, f"{base_dir}/{name}")
    return transaction_stream(spark, base_dir, file_pattern=name)


def run_until_caught_up(writer, checkpoint: str, available_now: bool = True):
    """Start a stream writer with its checkpoint folder and, for a catch-up run, wait.

    With ``available_now`` the query processes everything present at start
    (in as many micro-batches as the source limits allow) and stops; the
    checkpoint lets the next run continue where this one ended.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def job_folders(location: str) -> dict:
    """Standard sub-folders of a streaming job: checkpoints and outputs."""
    return {
        "checkpoint": os.path.join(location, "checkpoint"),
        "output": os.path.join(location, "output"),
        "static": os.path.join(location, "static"),
        "staged": os.path.join(location, "staged"),
    }
