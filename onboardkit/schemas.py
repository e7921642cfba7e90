"""Declared schemas of the raw extracts and of the metrics table."""

from __future__ import annotations

from pyspark.sql import types as T

ONBOARDING_RAW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_login_dt", T.StringType()),
    T.StructField("activacion_dt", T.StringType()),
    T.StructField("setup_dt", T.StringType()),
    T.StructField("habito_dt", T.StringType()),
    T.StructField("activacion", T.IntegerType()),
    T.StructField("setup", T.IntegerType()),
    T.StructField("return", T.IntegerType()),
])

USERS_RAW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("signup_ts", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("device_os", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

TRANSACTIONS_RAW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("transaction_dt", T.StringType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

ONBOARDING = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_login_dt", T.DateType()),
    T.StructField("activacion_dt", T.DateType()),
    T.StructField("setup_dt", T.DateType()),
    T.StructField("habito_dt", T.DateType()),
    T.StructField("activacion", T.IntegerType()),
    T.StructField("setup", T.IntegerType()),
    T.StructField("return", T.IntegerType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("transaction_dt", T.DateType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

METRICS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("ab_group", T.StringType()),
    T.StructField("drop", T.IntegerType()),
    T.StructField("activacion", T.IntegerType()),
    T.StructField("setup", T.IntegerType()),
    T.StructField("habito_calc", T.IntegerType()),
])

METRICS_COLUMNS = tuple(f.name for f in METRICS.fields)
METRICS_VALUE_COLUMNS = METRICS_COLUMNS[1:]

RAW_SCHEMAS = {
    "lk_onboarding": ONBOARDING_RAW,
    "dim_users": USERS_RAW,
    "bt_users_transactions": TRANSACTIONS_RAW,
}
