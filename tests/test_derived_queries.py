"""Queries without reference SQL, checked by round trips and exact versions.

* streaming upkeep ends where the batch build ends;
* incremental upkeep and the change feed reproduce a full rebuild;
* sketches stay within their error of the exact counts, and the heavy
  hitter list equals the exact one (candidates are counted exactly);
* written tables read back equal to what was written;
* the bootstrap is repeatable and brackets its point estimate;
* the models score every user and beat chance on held-out users.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from onboardkit.operators import approx, audit, cohorts, incremental, models
from onboardkit.plans import etl
from onboardkit.plans import queries as q
from onboardkit.plans.metrics import MetricsParts
from onboardkit.sources.raw import read_onboarding, read_raw_tables, read_transactions, read_users
from onboardkit.testing.compare import frames_equal

FOLDERS = ["small_dir", "odd_dir"]


def same(left, right, columns=None):
    ok, why = frames_equal(left.toPandas(), right.toPandas(), columns)
    assert ok, why


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_refresh_ends_at_the_batch_metrics(spark, request, folder):
    base = request.getfixturevalue(folder)
    same(q.metrics_stream_refresh(spark, base), q.user_metrics(spark, base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_upsert_equals_a_rebuild(spark, request, folder):
    base = request.getfixturevalue(folder)
    same(q.metrics_incremental_upsert(spark, base), q.user_metrics(spark, base))


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_feed_turns_old_metrics_into_new(spark, request, folder):
    base = request.getfixturevalue(folder)
    old = q.user_metrics_as_of(spark, base).toPandas()
    new = q.user_metrics(spark, base).toPandas()
    changes = q.metrics_changes_since_cutoff(spark, base, q.AS_OF_CUTOFF).toPandas()
    kind = "change_type" if "change_type" in changes else "change"
    assert set(changes[kind]) <= {"insert", "update", "delete"}
    old_ids, new_ids = set(old["user_id"]), set(new["user_id"])
    by_kind = {k: set(changes.loc[changes[kind] == k, "user_id"])
               for k in ("insert", "update", "delete")}
    assert by_kind["insert"] == new_ids - old_ids
    assert by_kind["delete"] == old_ids - new_ids
    both = old.merge(new, on="user_id", suffixes=("_o", "_n"))
    differs = False
    for c in (c for c in new.columns if c != "user_id"):
        a, b = both[f"{c}_o"], both[f"{c}_n"]
        differs = differs | ~((a == b) | (a.isna() & b.isna()))
    assert by_kind["update"] == set(both.loc[differs, "user_id"])


def test_as_of_after_every_load_is_the_full_metrics(spark, small_dir):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    same(incremental.user_metrics_as_of(read_onboarding(spark, small_dir),
                                        read_transactions(spark, small_dir), late),
         q.user_metrics(spark, small_dir))


def test_as_of_uses_only_rows_landed_before_the_cutoff(spark, small_dir):
    onboarding, transactions = read_onboarding(spark, small_dir), read_transactions(spark, small_dir)
    cutoff = q.AS_OF_CUTOFF
    want = MetricsParts(onboarding, transactions.where(
        F.col("loaded_at") < F.lit(cutoff.replace(tzinfo=None)))).metrics
    same(incremental.user_metrics_as_of(onboarding, transactions, cutoff), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_activity_stream_equals_batch_counts(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = q.daily_activity_stream(spark, base)
    want = approx.daily_activity(read_transactions(spark, base))
    same(got.select(*want.columns), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_habit_alerts_name_exactly_the_habit_users(spark, request, folder):
    base = request.getfixturevalue(folder)
    alerted = {r.user_id for r in q.habit_reached_stream(spark, base).select("user_id").collect()}
    habit = {r.user_id for r in q.user_metrics(spark, base)
             .where(F.col("habito_calc") == 1).select("user_id").collect()}
    assert alerted == habit


def test_offset_profile_counts_users_once_per_bucket(spark):
    rows = [("a", -1, 2), ("a", 0, 1), ("a", 30, 4), ("b", 30, 1), ("b", None, 3), ("b", None, 1)]
    activity = spark.createDataFrame(rows, "user_id string, diff_days int, n_rows long")
    got = {r.bucket: (r.n_rows, r.n_users) for r in cohorts.transaction_offset_profile(activity).collect()}
    assert got == {"before_login": (2, 1), "window": (6, 2), "after_window": (0, 0), "unknown": (4, 1)}


def test_sketch_counts_are_close_to_exact(spark, small_dir):
    tables = read_raw_tables(spark, small_dir)
    exact = {r[0]: r[1] for r in audit.distinct_user_counts(tables).collect()}
    est = {r.dataset: r.n_users_est for r in approx.distinct_users_approx(tables).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= max(2, 0.03 * n), name
    tx = read_transactions(spark, small_dir)
    exact_daily = {r.activity_date: r.active_users for r in approx.daily_activity(tx).collect()}
    for r in approx.daily_active_users_approx(tx).collect():
        n = exact_daily[r.activity_date]
        assert abs(r.active_users_est - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_equal_exact_counts(spark, request, folder):
    tx = read_transactions(spark, request.getfixturevalue(folder))
    n = tx.count()
    exact = {r.user_id: r.c for r in tx.where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
             .where(F.col("c") >= 0.01 * n).collect()}
    got = {r.user_id: r.n_rows_est for r in approx.heavy_hitters_approx(tx).collect()}
    assert got == exact


def test_heavy_hitters_survive_many_small_tasks(spark, small_dir):
    """A user heavy overall but spread thinly is still found by some task."""
    tx = read_transactions(spark, small_dir).repartition(37)
    n = tx.count()
    exact = {r.user_id for r in tx.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .count().where(F.col("count") >= 0.01 * n).collect()}
    assert {r.user_id for r in approx.heavy_hitters_approx(tx).collect()} == exact


def test_etl_store_round_trip(spark, small_dir, tmp_path):
    result = etl.run_etl(spark, small_dir, str(tmp_path / "out"), log_audits=False)
    metrics = q.user_metrics(spark, small_dir)
    same(result.metrics, metrics)
    csv = spark.read.option("header", True).schema(metrics.schema).csv(result.csv_path)
    same(csv, metrics)
    again = etl.run_etl(spark, small_dir, str(tmp_path / "out"), log_audits=False)
    same(again.metrics, metrics)


def test_ingest_keeps_or_quarantines_every_row(spark, odd_dir, tmp_path):
    raw = read_transactions(spark, odd_dir)
    kept, quarantine = etl.land_transactions(spark, odd_dir, str(tmp_path / "tx"))
    assert kept.count() + quarantine.count() == raw.count()
    assert kept.where(F.col("transaction_dt").isNull() | F.col("user_id").isNull()).count() == 0
    ob_kept, ob_quarantine = etl.land_onboarding(spark, odd_dir, str(tmp_path / "ob"))
    assert ob_kept.count() + ob_quarantine.count() == read_onboarding(spark, odd_dir).count()


def test_filtered_export_matches_the_filter(spark, small_dir):
    exported = etl.filtered_user_export(spark, small_dir).toPandas()
    metrics = q.user_metrics(spark, small_dir).toPandas()
    want = metrics[(metrics["ab_group"] == "treatment") & (metrics["segment"] == 2)
                   & (metrics["habito_calc"] == 1)]
    assert sorted(exported["user_id"]) == sorted(want["user_id"])


def test_bootstrap_is_repeatable_and_brackets_the_estimate(spark, small_dir):
    first = q.ab_bootstrap_intervals(spark, small_dir).toPandas().sort_values("metric")
    second = q.ab_bootstrap_intervals(spark, small_dir).toPandas().sort_values("metric")
    ok, why = frames_equal(first, second)
    assert ok, why
    assert (first["n_replicates"] == 1000).all()
    assert (first["ci_low"] <= first["ci_high"]).all()
    inside = (first["ci_low"] - 1e-9 <= first["diff"]) & (first["diff"] <= first["ci_high"] + 1e-9)
    assert inside.all()


def test_sample_estimate_uses_a_tenth_of_users(spark, small_dir):
    sampled = q.ab_metrics_sample_estimate(spark, small_dir).toPandas()
    total = q.user_metrics(spark, small_dir).count()
    share = sampled["sampled_users"].sum() / total
    assert 0.05 <= share <= 0.15


def test_habit_model_beats_chance_on_held_out_users(spark, small_dir):
    parts = MetricsParts(read_onboarding(spark, small_dir), read_transactions(spark, small_dir))
    users = audit.current_users(read_users(spark, small_dir))
    scored, auc = models.habit_propensity(parts.metrics, parts.activity, users)
    assert scored.count() == parts.metrics.count()
    assert auc > 0.6


def test_drop_risk_scores_every_onboarded_user(spark, small_dir):
    scored = q.drop_risk_model(spark, small_dir)
    onboarded = q.onboarding_dedup(spark, small_dir)
    assert scored.count() == onboarded.count()
    assert scored.join(onboarded, "user_id", "left_anti").count() == 0
    assert scored.where(~F.col("drop_risk").between(0, 1) | F.col("drop_risk").isNull()).count() == 0


def test_clusters_cover_every_metrics_user(spark, small_dir):
    clusters = q.user_behaviour_clusters(spark, small_dir)
    metrics = q.user_metrics(spark, small_dir)
    assert clusters.count() == metrics.count()
    assert clusters.select("user_id").distinct().count() == metrics.count()
    assert clusters.where(F.col("cluster").isNull()).count() == 0


@pytest.mark.parametrize("model", [q.user_behaviour_clusters, q.habit_propensity_model])
def test_models_read_stored_features_instead_of_joining_anew(spark, small_dir, model):
    plan = model(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
