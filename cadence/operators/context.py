"""Weekly label shares across contexts (grade, state) and grade-band signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import action_columns
from cadence.functions import cosine, grade_band, grade_number, round_half_even, truthy_flag
from cadence.operators.common import dense_grid
from cadence.operators.features import l1_normalize

WEEK = "week_start"


def one_row_per_entity(dim: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Collapse an entity's repeated dimension rows (they are copies) to one."""
    return dim.dropDuplicates([entity])


def attach_context(labels: DataFrame, dim: DataFrame, cols, entity: str = "Student_ID") -> DataFrame:
    """Left join of context columns from a per-entity dimension table."""
    return labels.join(one_row_per_entity(dim.select(entity, *cols), entity), entity, "left")


def context_distribution(
    labels: DataFrame,
    dim: DataFrame,
    context: str,
    entity: str = "Student_ID",
    label: str = "label",
    digits: int | None = 4,
    all_labels: bool = False,
) -> DataFrame:
    """Label shares of entity-weeks within each context value, zero cells included.

    Weeks of entities without a dimension row, or with a null context, drop
    out. The label axis holds the labels of the kept weeks, or with
    ``all_labels`` every label observed anywhere in ``labels``.
    """
    kept = attach_context(labels, dim, [context], entity).where(F.col(context).isNotNull())
    counts = kept.groupBy(context, label).agg(F.count(F.lit(1)).alias("n"))
    domain = labels.select(label) if all_labels else None
    grid = dense_grid(counts, context, label, "n", col_values=domain)
    tot = F.sum("n").over(Window.partitionBy(context))
    pct = F.col("n") * F.lit(100.0) / tot
    return grid.select(
        context,
        F.col(label).cast("int").alias(label),
        F.col("n").cast("bigint"),
        (round_half_even(pct, digits) if digits is not None else pct).alias("pct"),
    )


def context_spread(distribution: DataFrame, label: str = "label", digits: int = 6) -> DataFrame:
    """Per label: number of contexts and the sample deviation of its share across them."""
    return distribution.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_contexts"),
        round_half_even(F.stddev_samp("pct"), digits).alias("std_pct"),
    )


def band_signatures(
    weekly: DataFrame,
    labels: DataFrame,
    dim: DataFrame,
    entity: str = "Student_ID",
    label: str = "label",
    digits: int | None = 6,
) -> DataFrame:
    """Mean action-only mix of each label in elementary (K-5) versus older (6-12) grades.

    Each week's 15 action counts are divided by their own sum (zero sum as
    1); weeks of entities without a dimension row drop out.
    """
    acts = action_columns()
    shares = l1_normalize(weekly, acts, keep=(entity, WEEK))
    bands = one_row_per_entity(dim.select(entity, "Grade_Level"), entity).select(
        entity, grade_band(grade_number(F.col("Grade_Level"))).alias("band")
    )
    j = shares.join(labels.select(entity, WEEK, label), [entity, WEEK]).join(bands, entity)
    r = (lambda c: round_half_even(c, digits)) if digits is not None else (lambda c: c)
    return j.groupBy(label, "band").agg(
        F.count(F.lit(1)).alias("n"), *[r(F.avg(c)).alias(c) for c in acts]
    )


def signature_similarity(
    signatures: DataFrame, label: str = "label", low: str = "K-5", high: str = "6-12", digits: int = 6
) -> DataFrame:
    """Cosine of each label's two band signatures (null if a band is absent) and their mean."""
    acts = action_columns()
    vec = F.array(*[F.col(c) for c in acts])
    per = signatures.groupBy(label).agg(
        F.first(F.when(F.col("band") == low, vec), ignorenulls=True).alias("_lo"),
        F.first(F.when(F.col("band") == high, vec), ignorenulls=True).alias("_hi"),
    )
    cos = per.select(label, cosine(F.col("_lo"), F.col("_hi")).alias("cosine"))
    mean = F.avg("cosine").over(Window.partitionBy())
    return cos.select(
        label,
        round_half_even(F.col("cosine"), digits).alias("cosine"),
        round_half_even(mean, digits).alias("mean_cosine"),
    )


def risk_flags(dim: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Clean boolean at-risk, special-education and withdrawal flags plus the grade band."""
    d = one_row_per_entity(dim, entity)
    g = grade_number(F.col("Grade_Level"))
    return d.select(
        entity,
        truthy_flag(F.col("At_Risk_Status")).alias("at_risk"),
        F.coalesce(F.col("IEP_Status"), F.lit(False)).alias("iep"),
        F.col("Withdrawn").alias("withdrawn"),
        g.alias("grade_number"),
        grade_band(g).alias("grade_band"),
    )
