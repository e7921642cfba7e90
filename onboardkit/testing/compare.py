"""Order-insensitive comparison of result sets.

Rows are compared as multisets after normalising values: NULL and NaN are
the same, integers and integral floats compare equal, floats compare to a
relative tolerance, dates and timestamps compare by their ISO text (a date as its midnight).
"""

from __future__ import annotations

import datetime as _dt
import math
import os

import pandas as pd


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, (bool,)):
        return bool(value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, float):
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, _dt.date):
        # Dates compare as midnight instants: pandas frames from some
        # engines carry dates as timestamps.
        return _dt.datetime.combine(value, _dt.time()).isoformat()
    return str(value)


def normalize_rows(pdf: pd.DataFrame, columns=None, digits: int = 9) -> list[tuple]:
    """Normalised, sorted row tuples of a pandas frame."""
    cols = list(columns or pdf.columns)
    rows = [tuple(_norm(v, digits) for v in row)
            for row in pdf[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def frames_equal(left: pd.DataFrame, right: pd.DataFrame, columns=None,
                 digits: int = 9) -> tuple[bool, str]:
    """Whether two frames hold the same rows; a short description if not."""
    cols = list(columns or left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return False, f"columns missing on the right: {missing}"
    a, b = normalize_rows(left, cols, digits), normalize_rows(right, cols, digits)
    if a == b:
        return True, ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_left = list((ca - cb).elements())[:5]
    only_right = list((cb - ca).elements())[:5]
    return False, (f"{len(a)} vs {len(b)} rows; only left: {only_left}; "
                   f"only right: {only_right}")


def register_duckdb_views(con, base_dir: str, tables) -> None:
    """Register each ``<base_dir>/<table>.parquet`` as a DuckDB view."""
    con.execute("SET TimeZone = 'UTC'")
    for table in tables:
        path = os.path.join(base_dir, f"{table}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
