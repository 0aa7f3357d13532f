"""Least squares from aggregated rows against a fit on the single rows."""

import numpy as np
import pytest

from cadence.operators.regression import label_effects

SCHEMA = "dominant_label int, at_risk boolean, iep boolean, grade double"


def test_equals_fit_on_single_rows(spark):
    rng = np.random.default_rng(5)
    label, risk, iep = rng.integers(1, 4, 80), rng.random(80) < 0.4, rng.random(80) < 0.2
    grade = 70 + 3.0 * label - 5 * risk + rng.normal(0, 4, 80)
    rows = [(int(a), bool(b), bool(c), float(d)) for a, b, c, d in zip(label, risk, iep, grade)]
    got = {r["term"]: (r["estimate"], r["std_error"]) for r in label_effects(spark.createDataFrame(rows, SCHEMA), "grade").collect()}

    x = np.column_stack([np.ones(80), label == 2, label == 3, risk, iep]).astype(float)
    beta = np.linalg.lstsq(x, grade, rcond=None)[0]
    sigma2 = ((grade - x @ beta) ** 2).sum() / 75
    error = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    for term, b, e in zip(("intercept", "label_2", "label_3", "at_risk", "iep"), beta, error):
        assert got[term] == pytest.approx((b, e), abs=1e-6)


def test_dependent_terms_and_few_rows(spark):
    rows = [(0, False, False, 80.0), (1, True, False, 70.0)]
    got = {r["term"]: tuple(r)[1:] for r in label_effects(spark.createDataFrame(rows, SCHEMA), "grade").collect()}
    assert got == {"intercept": (80.0, None), "label_1": (-10.0, None), "at_risk": (None, None), "iep": (None, None)}


def test_no_rows(spark):
    got = label_effects(spark.createDataFrame([], SCHEMA), "grade").collect()
    assert [tuple(r) for r in got] == [(t, None, None) for t in ("intercept", "at_risk", "iep")]
