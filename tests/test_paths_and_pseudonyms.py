"""Frequent day paths against all subsequences, and the laws of keyed pseudonyms."""

import hashlib
import hmac
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest

from cadence.operators import paths
from cadence.operators.paths import frequent_day_paths
from cadence.operators.pseudonyms import pseudonymize

LOG = "Student_ID string, Timestamp timestamp_ntz, Session_ID string, Action_Type string"


def test_frequent_paths_equal_all_shared_subsequences(spark):
    names = {"a": "Forum_View", "b": "Forum_Post", "c": "Video_Watch"}
    days = ["abcab", "abc", "cab", "aabb", "bca"] * 4
    start = datetime(2025, 9, 1, 8)
    rows = [
        (f"s{i}", start + timedelta(minutes=m), "x", names[a]) for i, day in enumerate(days) for m, a in enumerate(day)
    ]
    rows += rows[:5] + [(None, start, "x", "Forum_View"), ("s0", None, "x", "Forum_View"), ("s0", start, "x", "Login")]
    expected = {}
    for day in days:
        for path in {p for n in range(3, len(day) + 1) for p in combinations(day, n)}:
            expected[path] = expected.get(path, 0) + 1
    expected = {" > ".join(names[a] for a in p): n for p, n in expected.items() if 100 * n >= 40 * len(days)}
    got = frequent_day_paths(spark.createDataFrame(rows, LOG), percent=40).collect()
    assert expected and {r.path: r.n_days for r in got} == expected
    assert all(r.pct == 100 * r.n_days / len(days) and r.n_actions == r.path.count(">") + 1 for r in got)


def test_paths_are_counted_where_the_days_lie(spark):
    days = [[0, 1, 2, 1], [], [1, 0, 0], [2], [0, 2, 1, 0, 1]] * 3
    table = spark.createDataFrame([(d,) for d in days], "actions array<tinyint>").repartition(4)
    wanted = [p for n in (1, 2, 3) for p in product(range(3), repeat=n)]
    expected = {p: sum(p in set(combinations(d, len(p))) for d in days) for p in wanted}
    got = {}
    for n in (1, 2, 3):
        got |= paths._days_with(table, [p for p in wanted if len(p) == n], 3)
    assert got == expected


def test_pseudonyms_depend_on_id_and_secret_alone(spark):
    ids = ["STU_1", "stu_1", "STU_1 ", "", None, "STU_1", "\u00e9", "e\u0301"]
    df = spark.createDataFrame([(n, i) for n, i in enumerate(ids)], "n int, Student_ID string")
    secret = b"made up for this test"
    got = pseudonymize(df, secret)
    assert got.columns == ["n", "Student_Key"]
    keys = [r.Student_Key for r in got.orderBy("n").collect()]
    assert keys == [None if i is None else hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids]
    other = [r.Student_Key for r in pseudonymize(df, secret + b"!").orderBy("n").collect()]
    assert not set(keys) & set(other) - {None}
    with pytest.raises(ValueError):
        pseudonymize(df, b"short")


def test_repeated_events_are_dropped_in_the_order_of_the_moves(spark):
    at = [datetime(2025, 9, 1, 8, 0), datetime(2025, 9, 1, 8, 5), datetime(2025, 9, 1, 10, 0)]
    rows = [("S", at[0], None, "Forum_View"), ("S", at[0], None, "Forum_View"), ("S", at[0], "A", "Forum_View"),
            ("S", at[1], "A", "Grade_Check"), ("S", at[2], "A", "Forum_Post"), ("S", at[2], "A", "Forum_Post")]
    log = spark.createDataFrame(rows, "Student_ID string, Timestamp timestamp_ntz, Session_ID string, Action_Type string")
    made = paths.moves(log)
    assert sorted((r.from_action, r.to_action) for r in made.collect()) == [
        ("Forum_View", "Forum_View"), ("Forum_View", "Grade_Check"), ("Grade_Check", "Forum_Post")]
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[Student_ID" not in plan.replace("ObjectHashAggregate", "")
