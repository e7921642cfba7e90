"""Spark session settings for the onboarding jobs.

The jobs are written as declarative DataFrame plans; these settings let
Catalyst and adaptive query execution pick strategies at run time:

* AQE coalesces small shuffle partitions and splits skewed join partitions
  (one seller can hold a large share of all transactions).
* Shuffle partition count and file split size are parameters, sized for
  the cluster; tests use a handful of partitions.
* Session time zone is UTC: load timestamps are UTC instants and
  ``load_date`` is their UTC calendar day.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps the state of streams on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "onboardkit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which date derivations assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    Jobs that cut lineage or keep streaming state read the location from
    ``spark.checkpoint.dir`` (or the context's checkpoint directory); they
    never invent a machine-local one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, failing when none is configured."""
    location = checkpoint_dir(spark)
    if not location:
        raise ValueError(
            "no checkpoint location: set spark.checkpoint.dir to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(location)
    return location


def work_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's outputs under the shared checkpoint folder.

    Each call names a new folder, so concurrent or repeated runs never
    write over each other.
    """
    import uuid
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/onboardkit/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))



def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system; false for a file or nothing."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, none if it doesn't exist."""
    if not is_folder(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in fs.listStatus(hpath)]
