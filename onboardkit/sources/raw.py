"""Reading the raw extracts with declared schemas.

Extracts are read by column name against a declared schema: columns bind
by name (never by position), extra columns are tolerated and dropped, and
values are cast to the declared type.  Parquet is the default format; CSV
extracts are read as text (no schema inference, so an id like ``007``
keeps its zeros) and cast by name.

CSV files have one dialect for reading and writing, in which every value
survives: NULL is an empty field and empty text a quoted empty one, quotes
are doubled, backslashes are ordinary characters, and white space and line
breaks stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from onboardkit.config import ONBOARDING_TABLE, TRANSACTIONS_TABLE, USERS_TABLE
from onboardkit.schemas import RAW_SCHEMAS


_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Instants are written with their offset, so they don't depend on the session's time zone.
CSV_WRITE_OPTIONS = _CSV_DIALECT | {"nullValue": "", "emptyValue": '""',
                                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: The reader takes empty text for NULL if its null value is empty text, hence one that no extract holds.
CSV_READ_OPTIONS = _CSV_DIALECT | {"nullValue": "\0null\0", "emptyValue": "", "multiLine": True}


def read_csv(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read CSV files with a header as text columns.

    All files must have the same columns in the same order, or the job fails.
    Values may hold line breaks, so a file is read by one task: large extracts
    should come as many files.
    """
    reader = spark.read.options(**(CSV_READ_OPTIONS | (options or {})))
    return reader.schema(reader.csv(path).schema).option("enforceSchema", False).csv(path)


def conform(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types.

    A missing column is an error when ``strict``; otherwise it becomes NULL.
    Matching ignores case, as Spark's resolution does.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        if name is None:
            if strict:
                raise ValueError(f"column {field.name!r} missing; found {df.columns}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        source = df[name]
        if df.schema[name].dataType != field.dataType:
            source = source.cast(field.dataType)
        cols.append(source.alias(field.name))
    return df.select(cols)


def extract_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of an extract: ``<base_dir>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_extract(spark: SparkSession, path: str, schema: T.StructType,
                 fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read one extract and conform it to ``schema`` by column name."""
    if fmt == "csv":
        df = read_csv(spark, path, options)
    else:
        df = spark.read.options(**(options or {})).format(fmt).load(path)
    return conform(df, schema)


def read_onboarding(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The onboarding extract, raw (date texts unparsed)."""
    return read_extract(spark, extract_path(base_dir, ONBOARDING_TABLE, fmt),
                        RAW_SCHEMAS[ONBOARDING_TABLE], fmt)


def read_users(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The change-tracked user dimension, raw."""
    return read_extract(spark, extract_path(base_dir, USERS_TABLE, fmt),
                        RAW_SCHEMAS[USERS_TABLE], fmt)


def read_transactions(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """The transaction log extract, raw (date texts unparsed)."""
    return read_extract(spark, extract_path(base_dir, TRANSACTIONS_TABLE, fmt),
                        RAW_SCHEMAS[TRANSACTIONS_TABLE], fmt)


def read_raw_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> dict:
    """All three extracts by table name."""
    return {
        ONBOARDING_TABLE: read_onboarding(spark, base_dir, fmt),
        USERS_TABLE: read_users(spark, base_dir, fmt),
        TRANSACTIONS_TABLE: read_transactions(spark, base_dir, fmt),
    }
