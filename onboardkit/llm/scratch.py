"""Intermediate tables of one job, kept in the cluster's shared folder.

Writing a table cuts its lineage: later steps read files that every executor
sees, so a lost executor costs a few tasks and not the steps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onboardkit.session import work_location


_ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


class Scratch:
    """Writes tables to a fresh folder and removes those that are used up."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = work_location(spark, job)
        self._made: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def save(self, df: DataFrame, arrow_rows: int | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the written table.

        ``arrow_rows`` is how many rows Python steps of this table get at once, if
        not the session's number; rows with long arrays need a smaller one.
        """
        self._count += 1
        path = f"{self.folder}/{self._count}"
        usual = self.spark.conf.get(_ARROW_ROWS)
        self.spark.conf.set(_ARROW_ROWS, str(arrow_rows or usual))
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_ARROW_ROWS, usual)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            made = self._made.pop(id(table), None)
            if made is not None:
                where = jvm.org.apache.hadoop.fs.Path(made[1])
                conf = self.spark.sparkContext._jsc.hadoopConfiguration()
                where.getFileSystem(conf).delete(where, True)
