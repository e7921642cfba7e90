"""Readers and writers: raw extracts in, metrics table and CSV copies out."""

from onboardkit.sources.raw import (
    conform, read_extract, read_onboarding, read_transactions, read_users, read_raw_tables,
)
from onboardkit.sources.store import (
    read_metrics, table_status, write_csv, write_metrics, export_users,
)

__all__ = [
    "conform", "read_extract", "read_onboarding", "read_transactions", "read_users",
    "read_raw_tables", "read_metrics", "table_status", "write_csv", "write_metrics",
    "export_users",
]
