"""Periodic runs against a search of every period at every place."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from cadence.llm import periodic_runs


def brute_force(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            a, b = start, stop + q
            shorter = any(all(words[i] == words[i + d] for i in range(a, b - d)) for d in range(1, q))
            if stop > start and b - a >= max(6, 4 * q) and not shorter:
                found.append((a, b - a, q))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice("ab") for _ in range(rng.randrange(0, 12))]
    for _ in range(rng.randrange(0, 4)):
        period = [rng.choice("abcA") for _ in range(rng.randrange(1, 8))]
        words += (period * 12)[: rng.randrange(0, 5 * len(period) + 4)]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(1500)]
    rows = [(n, rng.choice([" ", "\n\t", " \r"]).join(t), "x") for n, t in enumerate(texts)]
    rows += [(2000, None, "x"), (2001, "", None), (2002, " \n ", "x"), (None, "a a a a a a b", "x"), (7, rows[7][1], "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    got = periodic_runs.find_runs(table).withColumn("top", periodic_runs.strongest(F.col("runs"))).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.text or "").split()
        runs = brute_force(words)
        assert [tuple(x) for x in r.runs] == runs
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (r.top and tuple(r.top)) == best
    assert periodic_runs.find_runs(table.limit(0)).count() == 0


def test_a_long_text_of_one_period(spark):
    text = " ".join(f"w{n % 700}" for n in range(70_000))
    got = periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(x) for x in got.runs] == [(0, 70_000, 700)]
    assert got.collapsed_text == " ".join(f"w{n}" for n in range(700))
