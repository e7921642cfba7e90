"""Extracts in one file or many, exact CSV copies, and dates that ignore the session's time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from onboardkit.operators.audit import late_arrival_report, current_users
from onboardkit.sources.store import write_csv
from onboardkit.streaming.source import extract_stream, run_until_caught_up


@pytest.mark.parametrize("layout", ["file", "folder"])
def test_stream_reads_every_layout_and_goes_on_after_a_stop(spark, small_dir, tmp_path, layout):
    name = "bt_users_transactions.parquet"
    log = spark.read.parquet(f"{small_dir}/{name}")
    out, base = str(tmp_path / "out"), small_dir
    if layout == "folder":
        base = str(tmp_path / "extracts")
        log.repartition(3).write.parquet(f"{base}/{name}")

    def catch_up() -> int:
        writer = extract_stream(spark, base).writeStream.format("parquet").option("path", out)
        run_until_caught_up(writer, str(tmp_path / "checkpoint"))
        return spark.read.parquet(out).count()

    rows = log.count()
    assert catch_up() == rows and catch_up() == rows
    if layout == "folder":
        log.limit(5).write.mode("append").parquet(f"{base}/{name}")
        assert catch_up() == rows + 5


def test_csv_copy_keeps_padded_ids(spark, tmp_path):
    ids = [" u1", "u1", "u1 ", "0007"]
    write_csv(spark.createDataFrame([(i,) for i in ids], "user_id string"), str(tmp_path / "ids"))
    assert sorted(r[0] for r in spark.read.csv(str(tmp_path / "ids"), header=True).collect()) == sorted(ids)


def test_load_dates_are_utc_in_every_time_zone(spark):
    loaded = datetime(2024, 3, 2, 1, 0, tzinfo=timezone.utc)
    log = spark.createDataFrame([("u", "2024-02-28", loaded)], "user_id string, transaction_dt string, loaded_at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        row = late_arrival_report(log).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["load_date"], row["max_lateness_days"]) == (date(2024, 3, 2), 3)


def test_channels_lose_white_space_of_any_kind(spark):
    users = spark.createDataFrame([("u", "\t Organic\n", datetime(2024, 1, 1))],
                                  "user_id string, acquisition_channel string, updated_at timestamp")
    assert current_users(users).first()["acquisition_channel"] == "organic"


def test_repeats_that_decide_a_segment_vote_do_not_undo_a_habit(spark, tmp_path):
    """Repeated rows win the user's vote; counted once, the vote is NULL, but the days are the same."""
    from onboardkit.plans import queries
    onboarding = [("u", "2024-01-01", None, None, None, 1, 1, 1)]
    log = [("u", f"2024-01-0{day}", 1 if day == 2 else None, 1, datetime(2024, 1, day)) for day in range(2, 8)]
    log += [log[0]] * 8
    spark.createDataFrame(onboarding, "user_id string, first_login_dt string, activacion_dt string, setup_dt string, "
                          "habito_dt string, activacion int, setup int, return int") \
        .write.parquet(str(tmp_path / "lk_onboarding.parquet"))
    spark.createDataFrame(log, "user_id string, transaction_dt string, segment int, type int, loaded_at timestamp") \
        .write.parquet(str(tmp_path / "bt_users_transactions.parquet"))
    assert queries.user_metrics(spark, str(tmp_path)).first()["habito_calc"] == 1
    assert queries.duplicate_impact_on_habit(spark, str(tmp_path)).count() == 0
    assert queries.habit_active_days(spark, str(tmp_path)).first()["active_days"] == 6
