"""Least squares on 0/1 terms, solved from one aggregated row per combination of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions import round_half_even


def _independent(x: np.ndarray) -> list[int]:
    """Columns that are no linear combination of the ones before them."""
    kept: list[int] = []
    for j in range(x.shape[1]):
        if len(x) and np.linalg.matrix_rank(x[:, [*kept, j]]) > len(kept):
            kept.append(j)
    return kept


def label_effects(
    df: DataFrame, value: str, label: str = "dominant_label", flags: tuple[str, ...] = ("at_risk", "iep"), digits: int = 6
) -> DataFrame:
    """(term, estimate, std_error) of ``value`` explained by ``label`` and boolean ``flags``.

    Terms are the intercept, ``label_<n>`` for every observed label but the
    smallest, and the flags. One that is a linear combination of earlier terms
    is left out of the fit and gets nulls; errors are null when the rows do not
    outnumber the fitted terms. Rows without a value or label do not count. Only
    one row per combination of label and flags reaches the driver: its size,
    mean and variance hold all that the fit needs.
    """
    y = F.col(value).cast("double")
    cells = (
        df.where(y.isNotNull() & F.col(label).isNotNull())
        .groupBy(label, *flags)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("variance"))
        .toPandas()
    )
    labels = sorted(cells[label].unique())[1:]
    terms = ["intercept", *[f"label_{v}" for v in labels], *flags]
    columns = [np.ones(len(cells)), *[cells[label] == v for v in labels], *[cells[f] for f in flags]]
    x = np.column_stack([np.asarray(c, dtype="float64") for c in columns])
    kept = _independent(x)
    n, mean = cells["n"].to_numpy("float64"), cells["mean"].to_numpy("float64")
    found: dict[int, tuple[float, float | None]] = {}
    if kept:
        root = np.sqrt(n)
        q, r = np.linalg.qr(x[:, kept] * root[:, None])
        beta = np.linalg.solve(r, q.T @ (mean * root))
        left = float((n * (mean - x[:, kept] @ beta) ** 2).sum() + (n * cells["variance"].to_numpy("float64")).sum())
        free = n.sum() - len(kept)
        spread = np.sqrt((np.linalg.inv(r) ** 2).sum(1))
        found = {j: (float(b), float(s * np.sqrt(left / free)) if free > 0 else None) for j, b, s in zip(kept, beta, spread)}
    rows = [(term, *found.get(j, (None, None))) for j, term in enumerate(terms)]
    out = df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double")
    return out.select("term", *[round_half_even(F.col(c), digits).alias(c) for c in ("estimate", "std_error")])
