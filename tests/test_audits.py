"""The quality profile equals a plain pandas count over the same extracts."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from onboardkit.config import RAW_TABLES
from onboardkit.plans import queries as q
from tests.test_metrics_rules import parse

DATE_TEXTS = {"lk_onboarding": ("first_login_dt", "activacion_dt", "setup_dt", "habito_dt"),
              "bt_users_transactions": ("transaction_dt",)}


def expected_quality(base):
    out = {}
    for name in RAW_TABLES:
        pdf = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
        for c in pdf.columns:
            out[(name, "null", c)] = int(pdf[c].isna().sum())
        for c in DATE_TEXTS.get(name, ()):
            texts = pdf[c].dropna()
            out[(name, "bad_date", c)] = int(sum(parse(t) is None for t in texts))
        ids = pdf["user_id"].dropna()
        out[(name, "duplicate_key", "user_id")] = int(len(ids) - ids.nunique())
        distinct = len(pdf.astype(object).where(pdf.notna(), "<null>").drop_duplicates())
        out[(name, "repeated_row", "*")] = int(len(pdf) - distinct)
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quality_report_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.table_name, r.check_name, r.column_name): r.n_rows
           for r in q.quality_report(spark, base).collect()}
    assert got == expected_quality(base)


def test_extract_profile_agrees_with_the_separate_counts(spark, odd_dir):
    from onboardkit.operators import audit
    from onboardkit.sources.raw import read_raw_tables
    tables = read_raw_tables(spark, odd_dir)
    profile = {r.dataset: (r.n_rows, r.n_users) for r in audit.extract_profile(tables).collect()}
    rows = {r[0]: r[1] for r in audit.input_row_counts(tables).collect()}
    users = {r[0]: r[1] for r in audit.distinct_user_counts(tables).collect()}
    assert profile == {name: (rows[name], users[name]) for name in rows}


def test_load_profile_agrees_with_the_separate_audits(spark, odd_dir):
    from onboardkit.operators import audit
    from onboardkit.sources.raw import read_raw_tables
    tables = read_raw_tables(spark, odd_dir)
    onboarding, transactions = tables["lk_onboarding"], tables["bt_users_transactions"]
    users = {r[0]: r[1] for r in audit.distinct_user_counts(tables).collect()}
    assert tuple(audit.load_profile(onboarding, transactions).first()) == (
        onboarding.count(), users["lk_onboarding"], transactions.count(), users["bt_users_transactions"],
        audit.users_without_transactions(onboarding, transactions).count())
    assert tuple(audit.load_profile(onboarding.limit(0), transactions.limit(0)).first()) == (0, 0, 0, 0, 0)
