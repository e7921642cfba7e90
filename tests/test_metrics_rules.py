"""The per-user metrics equal a plain-Python statement of the rules.

Inputs are small rows built here, with the odd cases the extracts can
carry: repeated registrations, NULL and blank-padded ids, junk and
time-suffixed date texts, NULL segments and types, tied segment votes,
transactions before login and exact repeats.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest

from onboardkit.config import MetricsConfig
from onboardkit.plans.metrics import MetricsParts
from onboardkit.schemas import METRICS_COLUMNS, ONBOARDING_RAW, TRANSACTIONS_RAW

ORDER = ("first_login_dt", "activacion", "setup", "return",
         "activacion_dt", "setup_dt", "habito_dt")


def parse(text):
    if text is None or len(text) < 10:
        return None
    head = text[:10]
    if not (head[:4].isdigit() and head[4] == "-" and head[5:7].isdigit()
            and head[7] == "-" and head[8:10].isdigit()):
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def arm(user_id, share=0.05, salt="ab"):
    digest = hashlib.md5(f"{salt}:{user_id}".encode()).hexdigest()
    return "control" if int(digest[:8], 16) % 10000 < share * 10000 else "treatment"


def null_last(value):
    return (value is None, value if value is not None else 0)


def expected_metrics(onboarding, transactions, start=0, end=30, minimum=5):
    kept = {}
    for row in onboarding:
        if row["user_id"] is None:
            continue
        typed = dict(row)
        for c in ("first_login_dt", "activacion_dt", "setup_dt", "habito_dt"):
            typed[c] = parse(row[c])
        key = tuple(null_last(typed[c]) for c in ORDER)
        best = kept.get(row["user_id"])
        if best is None or key < best[0]:
            kept[row["user_id"]] = (key, typed)
    out = {}
    for uid, (_, ob) in kept.items():
        rows = [t for t in transactions if t["user_id"] == uid]
        if not rows:
            continue
        votes = {}
        for t in rows:
            votes[t["segment"]] = votes.get(t["segment"], 0) + 1
        segment = min(votes, key=lambda s: (-votes[s], s is None, s if s is not None else 0))
        if segment is None:
            continue
        login = ob["first_login_dt"]
        window = []
        for t in rows:
            day = parse(t["transaction_dt"])
            if login is not None and day is not None and start <= (day - login).days <= end:
                window.append((day, t["type"]))
        if segment == 1:
            measure = len({d for d, _ in window})
        elif segment == 2:
            measure = sum(1 for _, ty in window if ty in (8, 9))
        else:
            measure = None
        habit = 1 if measure is not None and measure >= minimum else 0
        out[uid] = (uid, segment, arm(uid), 1 if ob["return"] == 0 else 0,
                    ob["activacion"], ob["setup"], habit)
    return out


def fixed_rows():
    """Hand-built rows; ids and dates are made up for the test."""
    onboarding = [
        dict(user_id="u1", first_login_dt="2024-01-01", activacion_dt="2024-01-02",
             setup_dt=None, habito_dt=None, activacion=1, setup=0, **{"return": 1}),
        # u2 registered twice: the earlier login is kept.
        dict(user_id="u2", first_login_dt="2024-01-05 10:00:00", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=0, setup=0, **{"return": 0}),
        dict(user_id="u2", first_login_dt="2024-01-03", activacion_dt="2024-01-04",
             setup_dt="2024-01-04", habito_dt=None, activacion=1, setup=1, **{"return": 1}),
        # Junk login date: no window, votes still count.
        dict(user_id="u3", first_login_dt="not a date", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=0, setup=0, **{"return": None}),
        dict(user_id=" u1", first_login_dt="2024-01-01", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=0, setup=0, **{"return": 1}),
        dict(user_id=None, first_login_dt="2024-01-01", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=1, setup=1, **{"return": 1}),
        dict(user_id="u4", first_login_dt="2024-02-30", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=1, setup=0, **{"return": 0}),
        dict(user_id="u5", first_login_dt="2024-01-01", activacion_dt=None,
             setup_dt=None, habito_dt=None, activacion=1, setup=1, **{"return": 1}),
    ]
    transactions = []

    def tx(uid, day, segment, kind, times=1):
        for _ in range(times):
            transactions.append(dict(user_id=uid, transaction_dt=day, segment=segment,
                                     type=kind, loaded_at=dt.datetime(2024, 3, 1)))

    # u1: an individual active on five distinct days, one repeated, one outside.
    for day in ("2024-01-01", "2024-01-05", "2024-01-09", "2024-01-20", "2024-01-31"):
        tx("u1", day, 1, 1)
    tx("u1", "2024-01-05", 1, 1, times=3)
    tx("u1", "2024-02-01", 1, 1)
    tx("u1", "2023-12-31", 2, 8)
    # u2: a seller with five collections, two of them before login.
    tx("u2", "2024-01-01", 2, 8, times=2)
    tx("u2", "2024-01-03", 2, 9, times=3)
    tx("u2", "2024-01-10", 2, 8, times=2)
    tx("u2", "2024-01-10", 2, None)
    tx("u2", "garbage", 1, 8)
    # u3: a tie between segments 1 and 2 goes to the lower code.
    tx("u3", "2024-01-01", 2, 8)
    tx("u3", "2024-01-02", 1, 8)
    # u4: a tie between NULL and a code goes to the code.
    tx("u4", "2024-01-01", None, 1, times=2)
    tx("u4", "2024-01-01", 2, 8, times=2)
    # u5: NULL has strictly more rows, so no segment; dropped.
    tx("u5", "2024-01-01", None, 1, times=2)
    tx("u5", "2024-01-01", 1, 1)
    tx(" u1", "2024-01-01", 3, 1)
    tx(None, "2024-01-01", 1, 1)
    tx("nobody", "2024-01-01", 1, 1)
    return onboarding, transactions


def random_rows(seed, users=40, rows=600):
    """Random rows over a small id space, so repeats and ties are common."""
    rng = random.Random(seed)
    ids = [f"id{i}" for i in range(users)] + [None, " id1"]
    texts = ["2024-01-01", "2024-01-15", "2024-02-10", "2023-12-20", "junk", None,
             "2024-01-20T08:00:00", "2024-13-01"]

    def day():
        if rng.random() < 0.1:
            return rng.choice(texts)
        return (dt.date(2023, 12, 15) + dt.timedelta(days=rng.randrange(130))).isoformat()

    onboarding = []
    for _ in range(users + 10):
        onboarding.append(dict(
            user_id=rng.choice(ids), first_login_dt=rng.choice(texts),
            activacion_dt=day(), setup_dt=rng.choice([None, day()]), habito_dt=None,
            activacion=rng.choice([0, 1, None]), setup=rng.choice([0, 1]),
            **{"return": rng.choice([0, 1, None])}))
    transactions = [dict(user_id=rng.choice(ids), transaction_dt=day(),
                         segment=rng.choice([1, 1, 2, 2, None, 3]),
                         type=rng.choice([1, 8, 9, None, 4]),
                         loaded_at=dt.datetime(2024, 5, 1)) for _ in range(rows)]
    return onboarding, transactions


def run(spark, onboarding, transactions, config=None):
    ob = spark.createDataFrame([tuple(r[f.name] for f in ONBOARDING_RAW.fields)
                                for r in onboarding], ONBOARDING_RAW)
    tx = spark.createDataFrame([tuple(r[f.name] for f in TRANSACTIONS_RAW.fields)
                                for r in transactions], TRANSACTIONS_RAW)
    got = MetricsParts(ob, tx, config).metrics
    assert tuple(got.columns) == METRICS_COLUMNS
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len({r[0] for r in rows}), "one row per user"
    return {r[0]: r for r in rows}


def test_fixed_rows_follow_the_rules(spark):
    onboarding, transactions = fixed_rows()
    got = run(spark, onboarding, transactions)
    assert got == expected_metrics(onboarding, transactions)
    assert got["u1"][6] == 1 and got["u2"][6] == 1
    assert got["u2"][4] == 1, "the earlier registration is kept"
    assert got["u3"][1] == 1 and got["u4"][1] == 2
    assert "u5" not in got and " u1" in got


@pytest.mark.parametrize("seed", [1, 2])
def test_random_rows_follow_the_rules(spark, seed):
    onboarding, transactions = random_rows(seed)
    assert run(spark, onboarding, transactions) == expected_metrics(onboarding, transactions)


@pytest.mark.parametrize("start,end,minimum", [(0, 61, 5), (0, 90, 5), (3, 10, 2)])
def test_other_windows_and_minimums(spark, start, end, minimum):
    """Windows that fit the day mask and wider ones that take the two-pass form."""
    from onboardkit.config import DEFAULT_HABIT_RULES
    from dataclasses import replace
    rules = tuple(replace(r, minimum=minimum) for r in DEFAULT_HABIT_RULES)
    config = MetricsConfig(window_start=start, window_end=end, habit_rules=rules)
    onboarding, transactions = random_rows(7, users=30, rows=900)
    want = expected_metrics(onboarding, transactions, start, end, minimum)
    assert run(spark, onboarding, transactions, config) == want
