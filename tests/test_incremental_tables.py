"""Tables that are kept current or written as files: nothing lost, repeated or rewritten."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from onboardkit.operators.history import metrics_history
from onboardkit.operators.incremental import MetricsTable, user_attributes, user_metrics_as_of
from onboardkit.operators.skew import join_spread
from onboardkit.plans import etl
from onboardkit.plans import queries as q
from onboardkit.schemas import METRICS_COLUMNS, RAW_SCHEMAS
from onboardkit.sources.raw import read_extract, read_onboarding, read_raw_tables, read_transactions
from onboardkit.sources.store import write_csv
from onboardkit.streaming.metrics_refresh import metrics_table, run_metrics_refresh
from onboardkit.streaming.source import transaction_stream
from onboardkit.testing.compare import frames_equal

LOG = "user_id string, transaction_dt string, segment int, type int, loaded_at timestamp"


def same(left, right):
    ok, why = frames_equal(left.toPandas(), right.toPandas())
    assert ok, why


@pytest.fixture
def bogota(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def files(folder) -> dict[str, float]:
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(folder) for name in names}


def test_every_value_survives_csv(spark, tmp_path, bogota):
    # Deliberately awkward texts, made up for this test.
    texts = [None, "", " ", "007", " x ", "a,b", 'q"q', '"', '""', "back\\slash", "\\", '\\"', "l\nb", "c\r\nd", "e\rf",
             "\n", "#c", "null", "é漢", "\t", "a\0b", "'", '"a",b']
    moment = datetime(2024, 3, 10, 7, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [(text, date, k, None, moment + timedelta(hours=k)) for k, text in enumerate(texts) for date in (None, "", "N/A\\")]
    table = spark.createDataFrame([*rows, rows[0]], LOG)
    write_csv(table.select(*reversed(table.columns)).repartition(3), str(tmp_path / "log.csv"))
    back = read_extract(spark, str(tmp_path / "log.csv"), RAW_SCHEMAS["bt_users_transactions"], "csv")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, table.collect()))


def test_files_with_other_columns_fail_the_read(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    write_csv(spark.createDataFrame([("1", "2")], "a string, b string"), path)
    spark.createDataFrame([("1", "2")], "b string, a string").write.mode("append").csv(path, header=True)
    with pytest.raises(Exception, match="(?i)header"):
        read_extract(spark, path, spark.createDataFrame([], "a string, b string").schema, "csv").collect()


def test_job_on_csv_extracts_gives_the_same_metrics(spark, odd_dir, tmp_path):
    for name, table in read_raw_tables(spark, odd_dir).items():
        path = str(tmp_path / f"{name}.csv")
        write_csv(table.repartition(3), path)
        back = read_extract(spark, path, RAW_SCHEMAS[name], "csv")
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()
    same(etl.run_etl(spark, str(tmp_path), str(tmp_path / "out"), fmt="csv").metrics, q.user_metrics(spark, odd_dir))


def test_large_keys_are_dealt_over_tasks(spark):
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 2 == 0, "large").when(F.col("id") % 101 == 0, None)
        .otherwise(F.concat(F.lit("u"), F.col("id") % 997)).alias("user_id"), "id")
    users = spark.range(997).select(F.concat(F.lit("u"), "id").alias("user_id"), F.col("id").alias("age")) \
        .union(spark.createDataFrame([("large", 7), (None, 8)], "user_id string, age long"))
    # Small tables would be broadcast, and small tasks put together.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for how in ("inner", "left"):
            found = join_spread(rows, users, how=how, rows_per_piece=200)
            plain = rows.join(users, "user_id", how).select("user_id", "id", "age")
            assert found.columns == ["user_id", "id", "age"]
            assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
        held = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(held) > 2 and held[-1] < 3 * held[len(held) // 2]


def test_replayed_increment_writes_nothing_and_others_stay(spark, odd_dir, tmp_path):
    attributes = user_attributes(read_onboarding(spark, odd_dir))
    log = read_transactions(spark, odd_dir)
    cutoff = F.lit(q.INCREMENT_CUTOFF).cast("timestamp")
    table = MetricsTable(spark, str(tmp_path / "metrics"))
    assert table.apply("first", attributes, log.where(F.col("loaded_at") < cutoff))
    before = files(tmp_path)
    later = log.where(F.col("loaded_at") >= cutoff)
    assert table.apply("second", attributes, later)
    after = files(tmp_path)
    assert all(after[name] == time for name, time in before.items())
    new = spark.read.parquet(*{os.path.dirname(name) for name in after.keys() - before.keys()})
    assert new.join(later, "user_id", "left_anti").isEmpty()
    same(table.metrics(), q.user_metrics(spark, odd_dir))
    assert not table.apply("second", attributes, later) and files(tmp_path) == after


def test_many_increments_are_written_as_a_new_base(spark, small_dir, tmp_path):
    attributes = user_attributes(read_onboarding(spark, small_dir))
    log = read_transactions(spark, small_dir)
    table = MetricsTable(spark, str(tmp_path / "metrics"))
    table.increments_to_base = 2
    for part in range(5):
        assert table.apply(f"part{part}", attributes, log.where(F.pmod(F.xxhash64("user_id", "loaded_at"), F.lit(5)) == part))
    assert any(name.endswith("-base") for name in os.listdir(tmp_path / "metrics"))
    assert len(table.applied()) == 5
    same(table.metrics(), q.user_metrics(spark, small_dir))


def test_user_whose_vote_null_wins_leaves_the_table(spark, tmp_path):
    attributes = spark.createDataFrame([("u", None, "control", 0, 1, 1)], "user_id string, first_login_dt date, "
                                       "ab_group string, drop int, activacion int, setup int")
    table = MetricsTable(spark, str(tmp_path / "metrics"))
    table.apply("one", attributes, spark.createDataFrame([("u", "2024-01-01", 1, 1, datetime(2024, 1, 1))], LOG))
    assert table.metrics().count() == 1
    table.apply("two", attributes, spark.createDataFrame([("u", "2024-01-01", None, 1, datetime(2024, 1, 2))] * 2, LOG))
    assert table.metrics().count() == 0


def test_stream_goes_on_after_a_stop_batch_by_batch(spark, small_dir, tmp_path):
    onboarding, log = read_onboarding(spark, small_dir), read_transactions(spark, small_dir)
    landing, location = str(tmp_path / "landing"), str(tmp_path / "job")
    parts = [log.where(F.pmod(F.xxhash64("user_id", "transaction_dt"), F.lit(3)) == k) for k in range(3)]
    for step in (parts[:2], parts[2:]):
        for part in step:
            part.repartition(2).write.mode("append").parquet(landing)
        run_metrics_refresh(spark, transaction_stream(spark, landing, max_files_per_trigger=1), onboarding, location)
    table = metrics_table(spark, location)
    assert len(table.applied()) == 6
    same(table.metrics(), q.user_metrics(spark, small_dir))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_holds_the_metrics_of_every_day(spark, request, folder, bogota):
    base = request.getfixturevalue(folder)
    onboarding, log = read_onboarding(spark, base), read_transactions(spark, base)
    history = metrics_history(onboarding, log).cache()
    same(history.where("valid_to is null").select(*METRICS_COLUMNS), q.user_metrics(spark, base))
    for day in (datetime(2024, 1, 20, tzinfo=timezone.utc), datetime(2024, 5, 3, tzinfo=timezone.utc)):
        date = F.lit(day.date())
        there = history.where((F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date)))
        same(there.select(*METRICS_COLUMNS), user_metrics_as_of(onboarding, log, day + timedelta(days=1)))
    assert history.groupBy("user_id", "valid_from").count().where("count > 1").isEmpty()
    assert history.where("valid_to <= valid_from").isEmpty()
    history.unpersist()


def test_history_reads_the_transaction_log_once(spark, small_dir):
    history = metrics_history(read_onboarding(spark, small_dir), read_transactions(spark, small_dir))
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "loaded_at" in line for line in plan.splitlines()) == 1
