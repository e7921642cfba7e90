"""Reports over small tables whose results can be worked out by hand.

``PEOPLE`` stands for the metrics table with the dates of the onboarding extract: two
arms, two segments, one user with an unknown segment and one without any date.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from onboardkit.config import DEFAULT_HABIT_RULES
from onboardkit.operators import audit, cohorts, experiment, prepare, reports
from onboardkit.operators.audit import USER_ID_DIGITS
from onboardkit.operators.habit import qualifying_column

LOGIN = dt.date(2024, 1, 1)  # a Monday
COLUMNS = ("user_id string, segment int, ab_group string, drop int, activacion int, setup int, habito_calc int, "
           "first_login_dt date, activacion_dt date, setup_dt date, habito_dt date")


def _day(offset: int | None) -> dt.date | None:
    return None if offset is None else LOGIN + dt.timedelta(offset)


# user, segment, arm, drop, activated, set up, habit; days of login, activation, setup and habit.
PEOPLE = [
    ("c1", 1, "control", 1, 1, 0, 0, 0, 2, None, None),
    ("c2", 2, "control", 0, 0, 0, 0, 1, None, None, None),
    ("c3", 1, "control", 0, 1, 1, 1, 8, 9, 10, 20),
    ("c4", 2, "control", 0, 0, 0, 0, 8, None, None, None),
    ("t1", 1, "treatment", 0, 1, 1, 1, 0, 1, 4, 5),
    ("t2", 2, "treatment", 1, 1, 0, 0, 1, 5, None, None),
    ("t3", 1, "treatment", 0, 1, 1, 0, 8, 8, 9, 200),
    ("t4", 2, "treatment", 0, 1, 1, 1, 8, 12, 20, None),
    ("t5", 7, "treatment", 0, 0, 0, 0, 9, None, None, None),
    ("t6", 1, "treatment", None, None, None, 0, None, None, None, None),
]


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(*row[:7], *map(_day, row[7:])) for row in PEOPLE], COLUMNS).cache()


@pytest.fixture(scope="module")
def activity(spark):
    """One row a day of t1 (five days), t4 (six collections in two days), c1 (before login) and c2."""
    days = [("t1", d, 1, 0) for d in (0, 3, 4, 9, 30)] + [("t4", 9, 4, 4), ("t4", 15, 3, 2), ("c1", -2, 3, 0), ("c2", 2, 2, 0)]
    starts = {row[0]: row[7] for row in PEOPLE}
    measure = [qualifying_column(k) for k in range(len(DEFAULT_HABIT_RULES))]
    rows = [(user, _day(starts[user] + d), d, n,
             *(collections if rule.segment == 2 else n for rule in DEFAULT_HABIT_RULES)) for user, d, n, collections in days]
    return spark.createDataFrame(rows, "user_id string, transaction_dt date, diff_days int, n_rows long, "
                                 + ", ".join(f"{name} long" for name in measure)).cache()


def rows(frame, *keys):
    """Rows as dicts by the values of their keys."""
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in frame.collect()}


def test_significance_is_the_pooled_z_test(people):
    found = rows(experiment.ab_significance(people), "metric")
    assert len(found) == 4
    row = found["activation"]
    z = (4 / 6 - 2 / 4) / math.sqrt(0.6 * 0.4 * (1 / 4 + 1 / 6))
    assert (row["n_control"], row["n_treatment"]) == (4, 6)
    assert row["control_rate"] == pytest.approx(50) and row["treatment_rate"] == pytest.approx(400 / 6)
    assert row["z"] == pytest.approx(z) and row["significant"] is False


def test_segments_are_tested_apart_and_unknown_ones_left_out(people):
    found = rows(experiment.segment_ab_significance(people), "segment_nombre", "metric")
    assert {name for name, _ in found} == {"Individuals", "Sellers"}
    row = found["Sellers", "activation"]
    assert (row["n_control"], row["n_treatment"], row["diff"]) == (2, 2, 100)
    assert row["z"] == pytest.approx(2) and row["significant"] is True
    # Both Individuals of the control arm are activated, and all of the treatment arm whose flag is known.
    assert found["Individuals", "activation"]["control_rate"] == 100


def test_arm_sizes_are_held_against_the_intended_split(people):
    row = experiment.sample_ratio_mismatch(people).first()
    chi = (4 - 0.5) ** 2 / 0.5 + (6 - 9.5) ** 2 / 9.5
    assert row["chi_square"] == pytest.approx(chi)
    assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(chi / 2))) and row["mismatch"]
    assert not experiment.sample_ratio_mismatch(people, control_share=0.4).first()["mismatch"]
    assert experiment.sample_ratio_mismatch(people.limit(0)).first()["mismatch"] is None


def test_segment_shares_add_up_within_each_arm(people):
    found = rows(experiment.ab_balance_check(people), "ab_group", "segment")
    assert {key: r["n_users"] for key, r in found.items()} == {
        ("control", 1): 2, ("control", 2): 2, ("treatment", 1): 3, ("treatment", 2): 2, ("treatment", 7): 1}
    assert found["treatment", 1]["share_pct"] == pytest.approx(50)


def test_detectable_effect_shrinks_with_the_square_root_of_users(people):
    small = rows(experiment.ab_power_analysis(people), "metric")["activation"]
    large = rows(experiment.ab_power_analysis(people.union(people).union(people).union(people)), "metric")["activation"]
    assert small["mde_points"] == pytest.approx((1.959964 + 0.841621) * math.sqrt(0.25 * (1 / 4 + 1 / 6)) * 100, rel=1e-4)
    assert large["mde_points"] == pytest.approx(small["mde_points"] / 2)


def test_cumulative_arms_grow_by_login_date(people):
    found = rows(experiment.ab_cumulative_daily(people), "login_date", "ab_group")
    sizes = {(date - LOGIN).days: r["n_users"] for (date, arm), r in found.items() if arm == "control"}
    assert sizes == {0: 1, 1: 2, 8: 4, 9: 4}
    assert found[_day(9), "treatment"]["n_users"] == 5  # the user without a date is in no row
    assert found[_day(1), "control"]["activation_rate"] == pytest.approx(50)


def test_login_weeks_start_on_monday(people):
    weekly = rows(experiment.metrics_by_login_week(people, with_arm=False), "login_week")
    assert {week: r["total_users"] for week, r in weekly.items()} == {LOGIN: 4, _day(7): 5, None: 1}
    by_arm = rows(experiment.metrics_by_login_week(people), "login_week", "ab_group")
    assert by_arm[_day(7), "treatment"]["total_users"] == 3


def test_random_arms_are_repeatable_and_close_to_their_share(spark):
    users = spark.range(20_000).selectExpr("cast(id as string) AS user_id")
    first = rows(experiment.ab_random_assignment(users, 0.2, 1), "user_id")
    again = rows(experiment.ab_random_assignment(users.repartition(7), 0.2, 1), "user_id")
    other = rows(experiment.ab_random_assignment(users, 0.2, 2), "user_id")
    assert first == again and first != other
    assert sum(r["ab_group"] == "control" for r in first.values()) == pytest.approx(4000, abs=300)


def test_filters_offer_and_count_what_is_there(people):
    offered = {(r["dimension"], r["value"]) for r in reports.filter_options(people).collect()}
    assert offered == {("ab_group", "control"), ("ab_group", "treatment"), ("segment_nombre", "Individuals"),
                       ("segment_nombre", "Sellers"), ("segment_nombre", None)}
    count = reports.filter_match_count(people, "treatment", "Sellers", "Con Hábito").first()
    assert (count["matched"], count["total"]) == (1, 10)
    assert reports.filter_match_count(people, "Todos", None, "Todos").first()["matched"] == 10
    with pytest.raises(ValueError):
        reports.filter_match_count(people, outcome="no such outcome")


def test_missing_ids_are_counted_between_extracts(spark):
    def ids(*values):
        return spark.createDataFrame([(v,) for v in values], "user_id string")

    found = rows(audit.integrity_report(ids("a", "b", "b", None), ids("b", "c"), ids("a", "x", "y", "x", None)), "relation")
    assert {name: r["orphan_users"] for name, r in found.items()} == {
        "transactions_not_onboarded": 2, "onboarded_not_in_users": 1,
        "onboarded_without_transactions": 1, "users_not_onboarded": 1}


def test_padded_ids_are_malformed_only_without_their_padding(spark):
    good = "1" * USER_ID_DIGITS
    table = spark.createDataFrame([(good,), (f" {good}\t",), ("12x",), ("",), (None,)], "user_id string")
    row = audit.id_format_audit({"extract": table}, table).first()
    assert (row["n_rows"], row["null_ids"], row["padded_ids"], row["malformed_ids"], row["padded_matching"]) == (5, 1, 1, 2, 1)


def test_flags_are_held_against_their_dates(people):
    found = rows(audit.flag_date_consistency(people), "milestone", "flag", "has_date")
    assert {key: r["n_users"] for key, r in found.items() if key[0] == "activation"} == {
        ("activation", 1, True): 6, ("activation", 0, False): 3, ("activation", None, False): 1}
    flags = rows(prepare.flags_from_dates(people), "user_id")
    assert flags["t3"] == {"user_id": "t3", "activacion": 1, "setup": 1}
    assert flags["t6"] == {"user_id": "t6", "activacion": 0, "setup": 0}


def test_computed_habit_is_held_against_the_source(people):
    found = rows(cohorts.habit_source_agreement(people), "source_habit", "habito_calc")
    # A date outside the window is no habit of the source.
    assert {key: r["n_users"] for key, r in found.items()} == {(True, 1): 2, (False, 1): 1, (False, 0): 7}


def test_first_transaction_ignores_those_before_login(people, activity):
    found = rows(cohorts.time_to_first_transaction(activity, people), "user_id")
    assert len(found) == len(PEOPLE)
    assert {u: (r["first_tx_offset"], r["rows_before_login"]) for u, r in found.items() if u in ("c1", "c2", "t1", "t6")} == {
        "c1": (None, 3), "c2": (2, 0), "t1": (0, 0), "t6": (None, 0)}


def test_latency_quantiles_take_the_nearest_rank(people, activity):
    first = cohorts.time_to_first_transaction(activity, people)
    exact = rows(cohorts.milestone_latency_quantiles(people, first), "segment_nombre", "milestone")
    # Individuals were activated 2, 1, 1 and 0 days after login.
    row = exact["Individuals", "activation"]
    assert (row["n_users"], row["p50"], row["p90"], row["max_days"]) == (4, 1, 2, 2)
    assert exact == rows(cohorts.milestone_latency_quantiles_approx(people, first), "segment_nombre", "milestone")


def test_habit_is_reached_on_the_day_that_completes_the_rule(people, activity):
    found = rows(cohorts.habit_reached_day(activity, people), "user_id")
    # t1 needs five active days, t4 five collections: four on day 9 and two on day 15.
    assert {u: r["reached_day"] for u, r in found.items()} == {"t1": 30, "t4": 15}


def test_each_arm_has_a_row_for_every_day_of_the_window(people, activity):
    found = rows(cohorts.habit_reached_day_by_arm(cohorts.habit_reached_day(activity, people), people),
                 "ab_group", "reached_day")
    assert sorted(found) == [(arm, day) for arm in ("control", "treatment") for day in range(31)]
    # t1 (day 30) and t4 (day 15) are the treated users with a habit, out of six treated users.
    assert [found["treatment", day]["n_users"] for day in (14, 15, 16, 30)] == [0, 1, 0, 1]
    assert [found["treatment", day]["cumulative_users"] for day in (14, 15, 29, 30)] == [0, 1, 1, 2]
    last = found["treatment", 30]
    assert last["pct_of_habit_users"] == 100 and last["pct_of_arm"] == pytest.approx(100 * 2 / 6)
    assert found["control", 30]["n_users"] == 0 and found["control", 30]["pct_of_arm"] == 0


def test_wider_windows_hold_more_habits(people, activity):
    found = rows(cohorts.habit_window_sweep(activity, people), "segment", "window_days")
    assert [found[1, days]["habit_users"] for days in (7, 14, 30, 60, 90)] == [0, 0, 1, 1, 1]
    assert [found[2, days]["habit_users"] for days in (7, 14, 30, 60, 90)] == [0, 0, 1, 1, 1]
    assert found[1, 30]["n_users"] == 5 and found[1, 30]["habit_rate"] == pytest.approx(20)


def test_cohort_grid_has_every_day(people, activity):
    found = rows(cohorts.cohort_daily_activity(people, activity), "login_week", "day_offset")
    assert len(found) == 2 * 31
    assert found[LOGIN, 3]["active_users"] == 1 and found[LOGIN, 3]["active_pct"] == pytest.approx(25)
    assert found[_day(7), 9]["active_users"] == 1 and found[_day(7), 3]["active_users"] == 0


def test_activity_percentiles_count_idle_users(spark, people):
    counts = spark.createDataFrame([("t1", 5), ("c1", 1), ("t4", 7)], "user_id string, window_rows long")
    found = rows(cohorts.activity_percentiles(counts, people), "segment")
    assert (found[1]["n_users"], found[1]["p50"], found[1]["p90"], found[1]["max_rows"]) == (5, 0, 5, 5)
    assert found[2]["mean_rows"] == pytest.approx(7 / 4)


def test_type_mix_counts_rows_and_users(spark):
    window = spark.createDataFrame([("a", 1, 8), ("a", 1, 8), ("b", 1, 8), ("b", 1, None), ("c", 2, 8)],
                                   "user_id string, user_segment int, type int")
    found = rows(cohorts.type_mix_by_segment(window), "user_segment", "type")
    assert {key: (r["n_rows"], r["n_users"]) for key, r in found.items()} == {
        (1, 8): (3, 2), (1, None): (1, 1), (2, 8): (1, 1)}
