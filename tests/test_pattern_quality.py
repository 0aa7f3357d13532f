"""Centres matched between restarts, the exact silhouette, and the sweep over k, against brute force."""

import datetime as dt
from itertools import permutations

import numpy as np

from cadence.operators import clustering as cl
from cadence.plans import patterns


def test_centres_are_matched_at_least_cost():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 5, 6):
        for _ in range(60):
            cost = rng.integers(0, 6, (n, n)).astype(float) if rng.random() < 0.5 else rng.random((n, n))
            match = cl.cheapest_match(cost)
            assert sorted(match) == list(range(n))
            best = min(sum(cost[i, p[i]] for i in range(n)) for p in permutations(range(n)))
            assert np.isclose(cost[np.arange(n), match].sum(), best)


def test_centre_shift_ignores_the_numbering():
    rng = np.random.default_rng(2)
    first = rng.random((5, 3))
    assert cl.centre_shift([first, first[::-1], np.roll(first, 2, axis=0)]) == 0
    assert np.isclose(cl.centre_shift([first, first[::-1] + [3e-4, 4e-4, 0]]), 5e-4)
    assert cl.centre_shift([first]) == 0


def silhouette(x, label):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    out = []
    for i in range(len(x)):
        own = label == label[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, label == other].mean() for other in set(label) - {label[i]})
        out.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return float(np.mean(out))


def test_full_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(400, 3)), 1)  # many equal rows
    label = rng.integers(0, 4, 400)
    x[:30] = x[0]
    label[399] = 9
    rows = [(*map(float, p), int(c)) for p, c in zip(x, label)]
    table = spark.createDataFrame(rows, "a double, b double, c double, label int")
    for tile_rows in (30, 20_000):
        got = cl.full_silhouette(table, ["a", "b", "c"], tile_rows=tile_rows).first()
        assert got.n_weeks == 400 and np.isclose(got.score, silhouette(x, label), rtol=1e-9)
    one = cl.full_silhouette(table.where("label = 1"), ["a", "b", "c"]).first()
    assert one.n_weeks == int((label == 1).sum()) and one.score is None
    same = spark.createDataFrame([(1.0, 1), (1.0, 2), (1.0, 1), (1.0, 2)], "a double, label int")
    assert cl.full_silhouette(same, ["a"]).first().score == 0


def test_quality_and_choice_of_k_agree(spark, sf001):
    chosen = {r.k: r for r in patterns.select_k(spark, sf001, 2, 4, n_init=3).collect()}
    quality = {r.k: r for r in patterns.kmeans_quality(spark, sf001, 2, 4, n_init=3).collect()}
    assert {k: (r.inertia, r.chosen) for k, r in quality.items()} == {k: (r.inertia, r.chosen) for k, r in chosen.items()}
    assert all(r.centre_shift >= 0 for r in quality.values()) and sum(r.chosen for r in quality.values()) == 1


def test_fits_settle_before_they_pass_over_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(f"E{i}", dt.date(2025, 9, 1), *map(float, x)) for i, x in enumerate(rng.normal(size=(2000, 2)))]
    table = spark.createDataFrame(rows, "Student_ID string, week_start date, a double, b double").cache()
    passes, sums = [], cl._cluster_sums
    monkeypatch.setattr(cl, "_cluster_sums", lambda *args: passes.append(1) or sums(*args))
    cl.sweep_fits(table, ["a", "b"], [4, 5], n_init=3)
    assert len(passes) <= 3


def test_silhouettes_of_all_label_columns_share_one_pass(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x, one, two = rng.normal(size=(300, 2)), rng.integers(0, 3, 300), rng.integers(0, 5, 300)
    rows = [(f"E{i}", dt.date(2025, 9, 1), *map(float, p), int(one[i]), int(two[i])) for i, p in enumerate(x)]
    table = spark.createDataFrame(rows, "Student_ID string, week_start date, a double, b double, one int, two int")
    passes = []
    monkeypatch.setattr(cl, "sample_rows", lambda *args, f=cl.sample_rows: passes.append(1) or f(*args))
    got = {r.label: r.score for r in cl.silhouettes(table, ["a", "b"], ["one", "two"]).collect()}
    assert len(passes) == 1
    assert np.isclose(got["one"], silhouette(x, one)) and np.isclose(got["two"], silhouette(x, two))
