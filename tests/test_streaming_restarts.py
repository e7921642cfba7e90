"""Streaming jobs over several batches, stops and repeated batches, against plain batch results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from onboardkit.config import MetricsConfig
from onboardkit.operators import approx
from onboardkit.plans import queries as q
from onboardkit.plans.metrics import MetricsParts
from onboardkit.sources.raw import read_onboarding, read_transactions
from onboardkit.streaming import habit_alerts
from onboardkit.streaming.daily_activity import read_daily_activity, run_daily_activity
from onboardkit.streaming.source import transaction_stream
from onboardkit.testing.compare import frames_equal

LOG = "user_id string, transaction_dt string, segment int, type int, loaded_at timestamp"
LOGIN = date(2024, 1, 1)


def same(left, right):
    ok, why = frames_equal(left.toPandas(), right.toPandas())
    assert ok, why


def in_load_order(log, parts: int):
    """The log cut into parts that were loaded one after the other; rows without a time come last."""
    place = F.percent_rank().over(Window.orderBy(F.col("loaded_at").asc_nulls_last()))
    placed = log.withColumn("part", F.least(F.floor(place * parts), F.lit(parts - 1))).cache()
    return [placed.where(F.col("part") == k).drop("part") for k in range(parts)]


def land(part, landing):
    part.coalesce(1).write.mode("append").parquet(landing)


def moments_by_hand(log, users, config):
    """The load time that completed each user's rule, from rows held in plain Python."""
    loads = defaultdict(list)
    for row in log.join(users, "user_id").select("user_id", users.segment, "type", "loaded_at", "first_login_dt",
                                                 F.try_to_date(F.substring("transaction_dt", 1, 10), "yyyy-MM-dd").alias("day")).collect():
        if row.day and row.first_login_dt and 0 <= (row.day - row.first_login_dt).days <= config.window_end:
            if row.segment == 1 or row.type in (8, 9):
                loads[row.user_id, row.segment].append((row.loaded_at, row.day))
    found = {}
    for (user, segment), rows in loads.items():
        seen = []
        for moment, day in sorted(rows):
            if segment == 2 or day not in seen:
                seen.append(day)
            if len(seen) == 5:
                found[user] = moment
                break
    return found


def test_alerts_go_on_after_a_stop_and_are_sent_once(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(habit_alerts, "BATCHES_TO_BASE", 2)
    config = MetricsConfig()
    log = read_transactions(spark, small_dir)
    users = MetricsParts(read_onboarding(spark, small_dir), log).enriched.where("segment in (1, 2)") \
        .select("user_id", "segment", "first_login_dt").cache()
    landing, location = str(tmp_path / "landing"), str(tmp_path / "job")
    parts = in_load_order(log, 5)
    for step in (parts[:3], parts[3:]):
        for part in step:
            land(part, landing)
        habit_alerts.run_habit_alerts(spark, transaction_stream(spark, landing, max_files_per_trigger=1),
                                      users, location, config)
    alerts = [tuple(row) for row in habit_alerts.read_alerts(spark, location).collect()]
    want = moments_by_hand(log, users, config)
    assert len(want) > 10
    assert {user: moment for user, _, moment in alerts} == want and len(alerts) == len(want)
    # A batch that is repeated after a failure writes what it wrote before.
    job = habit_alerts.HabitAlerts(spark, location, config)
    job.apply(parts[4], users, 4)
    assert sorted(map(tuple, job.sent().collect()), key=str) == sorted(alerts, key=str)


@pytest.mark.parametrize("cuts", [[], [3], [1, 2, 3, 4, 5, 6]])
def test_alert_names_the_load_that_completed_the_rule(spark, tmp_path, cuts):
    """Made-up loads: the fifth day completes one rule, the fifth collection the other."""
    start = datetime(2024, 2, 1)
    rows = [(user, str(LOGIN + timedelta(day)), None, 8, start + timedelta(hours=hour))
            for user in ("days", "rows") for hour, day in enumerate((0, 0, 1, 2, 3, 31, 4, 5))]
    rows += [("few", str(LOGIN), None, 8, start)] * 4 + [("many", str(LOGIN), None, 8, start)] * 9
    rows += [("late", str(LOGIN), None, 8, None)] * 5 + [(None, str(LOGIN), None, 8, start), ("days", None, None, 8, start)]
    users = spark.createDataFrame([("days", 1, LOGIN), ("rows", 2, LOGIN), ("few", 2, LOGIN), ("many", 2, LOGIN),
                                   ("late", 2, LOGIN)], "user_id string, segment int, first_login_dt date")
    job = habit_alerts.HabitAlerts(spark, str(tmp_path), MetricsConfig())
    log = spark.createDataFrame(rows, LOG)
    hour = F.coalesce((F.col("loaded_at").cast("long") - F.lit(start).cast("timestamp").cast("long")) / 3600, F.lit(99))
    for k, (low, high) in enumerate(zip([0, *cuts], [*cuts, 100])):
        job.apply(log.where((hour >= low) & (hour < high)), users, k)
    assert {r.user_id: r.reached_loaded_at for r in job.sent().collect()} == {
        "days": start + timedelta(hours=6), "rows": start + timedelta(hours=4), "many": start, "late": None}


def test_daily_counters_go_on_after_a_stop_and_take_late_rows(spark, odd_dir, tmp_path):
    log = read_transactions(spark, odd_dir)
    landing, location = str(tmp_path / "landing"), str(tmp_path / "job")
    # Parts by hash: every part has rows for most dates, so later batches bring late rows.
    parts = [log.where(F.pmod(F.xxhash64("user_id", "loaded_at"), F.lit(3)) == k) for k in range(3)]
    for step in (parts[:2], parts[2:]):
        for part in step:
            land(part, landing)
        run_daily_activity(spark, transaction_stream(spark, landing, max_files_per_trigger=1), location)
    want = approx.daily_activity(log)
    same(read_daily_activity(spark, location).select(*want.columns), want)
