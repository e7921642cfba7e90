"""Helpers to compare query results with reference SQL results."""

from onboardkit.testing.compare import normalize_rows, frames_equal, register_duckdb_views

__all__ = ["normalize_rows", "frames_equal", "register_duckdb_views"]
