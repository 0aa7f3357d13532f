"""Agreement between two labellings: contingency, purity, ARI and NMI.

All measures are computed from the pair-count table ``n(a, b)``, which is a
single grouped count over the labelled rows (partial counts on the map
side, so a label or class holding most rows costs nothing extra). Pair
counts are doubles: ``A * B`` overflows a 64-bit integer at realistic sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import round_half_even
from cadence.operators.common import dense_grid, with_totals


def _c2(x: Column) -> Column:
    x = x.cast("double")
    return x * (x - F.lit(1.0)) / F.lit(2.0)


def first_per_entity(
    df: DataFrame, entity: str, value: str, order: str, out: str | None = None
) -> DataFrame:
    """One value per entity: the one on its earliest row (ties: the smallest value)."""
    return df.groupBy(entity).agg(
        F.min_by(F.col(value), F.struct(F.col(order), F.col(value))).alias(out or value)
    )


def attach_truth(labels: DataFrame, truth: DataFrame, entity: str, truth_col: str) -> DataFrame:
    """Add each entity's true class and drop rows without one."""
    return labels.join(truth, entity, "inner").where(F.col(truth_col).isNotNull())


def pair_counts(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, a, b).agg(F.count(F.lit(1)).alias("n"))


def contingency(df: DataFrame, a: str, b: str, digits: int = 4) -> DataFrame:
    """Counts of every observed (a, b) combination, zero cells included, with row percents."""
    counts = pair_counts(df, a, b)
    grid = dense_grid(counts, a, b, "n")
    totals = counts.groupBy(a).agg(F.sum("n").alias("_tot"))
    return grid.join(totals, a).select(
        a,
        b,
        F.col("n").cast("bigint").alias("n"),
        round_half_even(F.col("n") * F.lit(100.0) / F.col("_tot"), digits).alias("row_pct"),
    )


def purity(df: DataFrame, a: str, b: str, digits: int = 1) -> DataFrame:
    """Per ``a`` value: its most common ``b`` (ties: first by name) and that share in percent."""
    counts = pair_counts(df, a, b)
    return counts.groupBy(a).agg(
        F.min_by(F.col(b), F.struct(-F.col("n"), F.col(b))).alias("dominant"),
        round_half_even(F.max("n") * F.lit(100.0) / F.sum("n"), digits).alias("purity_pct"),
        F.sum("n").cast("bigint").alias("n"),
    )


def agreement_from_counts(counts: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """ARI, NMI and the number of rows from a pair-count table ``(by, a, b, n)``.

    The count table has one row per observed (a, b) cell, so it is small;
    margins come from windows over it and every sum is one grouped
    aggregate, so the labelled rows themselves are scanned only once.
    With C(x) = x(x-1)/2 and I, A, B the sums of C over cells, ``a`` totals
    and ``b`` totals, E = A*B / C(n): ARI = (I - E) / ((A + B)/2 - E), 1 when
    that denominator is 0. NMI = MI / ((H_a + H_b) / 2) with natural logs,
    1 when both entropies are 0.
    """
    n = F.col("n").cast("double")
    w_a = Window.partitionBy(*by, a)
    w_b = Window.partitionBy(*by, b)
    w_all = Window.partitionBy(*by)
    cells = counts.select(
        *by,
        a,
        b,
        n.alias("_n"),
        F.sum(n).over(w_a).alias("_na"),
        F.sum(n).over(w_b).alias("_nb"),
        F.sum(n).over(w_all).alias("_t"),
        (F.row_number().over(w_a.orderBy(b)) == 1).alias("_first_a"),
        (F.row_number().over(w_b.orderBy(a)) == 1).alias("_first_b"),
    )
    t = F.col("_t")
    na, nb, nc = F.col("_na"), F.col("_nb"), F.col("_n")
    agg = cells.groupBy(*by).agg(
        F.first(t).alias("_total"),
        F.sum(_c2(nc)).alias("_i"),
        F.sum(F.when(F.col("_first_a"), _c2(na)).otherwise(0.0)).alias("_a"),
        F.sum(F.when(F.col("_first_b"), _c2(nb)).otherwise(0.0)).alias("_b"),
        F.sum(nc / t * F.log(nc * t / (na * nb))).alias("_mi"),
        F.sum(F.when(F.col("_first_a"), -(na / t) * F.log(na / t)).otherwise(0.0)).alias("_ha"),
        F.sum(F.when(F.col("_first_b"), -(nb / t) * F.log(nb / t)).otherwise(0.0)).alias("_hb"),
    )
    expected = F.coalesce(F.try_divide(F.col("_a") * F.col("_b"), _c2(F.col("_total"))), F.lit(0.0))
    den = (F.col("_a") + F.col("_b")) / F.lit(2.0) - expected
    ari = F.when(den == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("_i") - expected, den))
    norm = (F.col("_ha") + F.col("_hb")) / F.lit(2.0)
    nmi = F.when(norm <= 0, F.lit(1.0)).otherwise(F.greatest(F.col("_mi"), F.lit(0.0)) / norm)
    return agg.select(*by, ari.alias("ari"), nmi.alias("nmi"), F.col("_total").cast("bigint").alias("n"))


def adjusted_rand_index(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Adjusted Rand index of labellings ``a`` and ``b``, per ``by`` group (one row if none).

    Pair counts are doubles, so A*B cannot overflow.
    """
    return agreement_from_counts(pair_counts(df, a, b, by), a, b, by).select(*by, "ari", "n")


def normalized_mutual_info(df: DataFrame, a: str, b: str) -> DataFrame:
    """Mutual information over the arithmetic mean of the two entropies (natural logs)."""
    return agreement_from_counts(pair_counts(df, a, b), a, b).select("nmi")


def validation_summary(df: DataFrame, a: str, b: str, digits: int = 6) -> DataFrame:
    """Rows, distinct labels and classes, ARI and NMI of ``a`` against ``b`` in one row.

    Everything comes from the pair-count table: one pass over the rows.
    """
    counts = pair_counts(df, a, b)
    sizes = counts.agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count_distinct(a).alias("n_labels"),
        F.count_distinct(b).alias("n_classes"),
    )
    scores = agreement_from_counts(counts, a, b)
    return with_totals(sizes, scores).select(
        "n_rows",
        "n_labels",
        "n_classes",
        round_half_even(F.col("ari"), digits).alias("ari"),
        round_half_even(F.col("nmi"), digits).alias("nmi"),
    )
