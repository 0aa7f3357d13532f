"""Relating weekly labels to outcomes: dominant labels, per-entity means, ANOVA, strata.

Both sides are reduced to one row per entity before they are joined, so the
joins are between entity-level tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import pass_flag, round_half_even, truthy_flag
from cadence.functions.stats import f_test_p_value
from cadence.operators.common import with_totals
from cadence.operators.context import one_row_per_entity

WEEK = "week_start"


def dominant_label(
    labels: DataFrame, entity: str = "Student_ID", label: str = "label", out: str = "dominant_label"
) -> DataFrame:
    """Each entity's most frequent label; a tie goes to the tied label reached earliest.

    Two small aggregates: count and first week per (entity, label), then the
    winner per entity by (-count, first week).
    """
    per = labels.groupBy(entity, label).agg(
        F.count(F.lit(1)).alias("_n"), F.min(WEEK).alias("_first")
    )
    return per.groupBy(entity).agg(
        F.min_by(F.col(label), F.struct(-F.col("_n"), F.col("_first"))).cast("int").alias(out),
        F.max("_n").cast("bigint").alias("n_weeks"),
    )


def student_outcomes(outcomes: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Per entity: number of course rows, mean grade, quiz and completion, and share passed."""
    return outcomes.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_courses"),
        F.avg(F.col("Final_Grade").cast("double")).alias("avg_final_grade"),
        F.avg(F.col("Quiz_Average").cast("double")).alias("avg_quiz"),
        F.avg(F.col("Course_Completion_Percentage").cast("double")).alias("avg_completion"),
        F.avg(pass_flag(F.col("Pass_Fail")).cast("double")).alias("pass_share"),
    )


def pass_label(outcomes: DataFrame, entity: str = "Student_ID", threshold: float = 0.5) -> DataFrame:
    """1 when at least ``threshold`` of an entity's course rows pass; plus the overall base rate."""
    per = outcomes.groupBy(entity).agg(
        (F.avg(pass_flag(F.col("Pass_Fail")).cast("double")) >= F.lit(threshold)).cast("int").alias("passed")
    )
    rate = per.agg(F.avg(F.col("passed").cast("double")).alias("base_rate"))
    return with_totals(per, rate).select(entity, "passed", "base_rate")


def outcomes_by_label(
    dominant: DataFrame, per_student: DataFrame, entity: str = "Student_ID", label: str = "dominant_label"
) -> DataFrame:
    """Students per dominant label and the means of their per-student means.

    The pass rate is the mean pass share rounded to 2 decimals, then scaled to percent.
    """
    j = dominant.select(entity, label).join(per_student, entity)
    return j.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_students"),
        round_half_even(F.avg("avg_final_grade"), 1).alias("avg_final_grade"),
        round_half_even(F.avg("avg_quiz"), 1).alias("avg_quiz"),
        round_half_even(F.avg("avg_completion"), 1).alias("avg_completion"),
        (round_half_even(F.avg("pass_share"), 2) * F.lit(100.0) + F.lit(0.0)).alias("pass_rate"),
    )


def anova(df: DataFrame, group: str, value: str, alpha: float = 0.05, digits: int = 6) -> DataFrame:
    """One-way ANOVA of ``value`` across ``group`` with eta-squared.

    Groups with one member are removed first. SSB = sum n_g (mean_g - mean)^2,
    SSW = sum n_g var_pop_g, F = (SSB/(k-1)) / (SSW/(N-k)); p is the upper
    F tail; eta2 = SSB / (SSB + SSW), null when that total is 0.
    """
    g = (
        df.groupBy(group)
        .agg(
            F.count(value).alias("n"),
            F.avg(F.col(value).cast("double")).alias("m"),
            F.var_pop(F.col(value).cast("double")).alias("v"),
        )
        .where(F.col("n") >= 2)
    )
    tot = g.agg(
        F.sum("n").alias("n_total"),
        F.count(F.lit(1)).alias("k"),
        F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n")).alias("grand"),
    )
    s = with_totals(g, tot).groupBy("n_total", "k").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    )
    df1 = (F.col("k") - 1).cast("bigint")
    df2 = (F.col("n_total") - F.col("k")).cast("bigint")
    fstat = F.try_divide(
        F.try_divide(F.col("ssb"), df1.cast("double")), F.try_divide(F.col("ssw"), df2.cast("double"))
    )
    s = s.select(
        fstat.alias("f"),
        df1.alias("df1"),
        df2.alias("df2"),
        F.try_divide(F.col("ssb"), F.col("ssb") + F.col("ssw")).alias("eta2"),
    ).withColumn("p", f_test_p_value(F.col("f"), F.col("df1"), F.col("df2")))
    return s.select(
        round_half_even(F.col("f"), digits).alias("f"),
        "df1",
        "df2",
        round_half_even(F.col("p"), digits).alias("p"),
        (F.col("p") < alpha).alias("significant"),
        round_half_even(F.col("eta2"), digits).alias("eta2"),
    )


def outcome_cohort(
    dominant: DataFrame, per_student: DataFrame, dim: DataFrame, entity: str = "Student_ID"
) -> DataFrame:
    """Dominant label and outcome means per entity, with clean at-risk and IEP flags (missing is false)."""
    flags = one_row_per_entity(dim.select(entity, "At_Risk_Status", "IEP_Status"), entity)
    j = (
        dominant.select(entity, "dominant_label")
        .join(per_student.select(entity, "avg_final_grade", "pass_share"), entity)
        .join(flags, entity, "left")
    )
    return j.select(
        entity,
        "dominant_label",
        "avg_final_grade",
        "pass_share",
        truthy_flag(F.col("At_Risk_Status")).alias("at_risk"),
        F.coalesce(F.col("IEP_Status"), F.lit(False)).alias("iep"),
    )


def risk_stratified(cohort: DataFrame, label: str = "dominant_label", digits: int = 4) -> DataFrame:
    """Mean grade per label split by the at-risk flag; an empty stratum has n 0 and a null mean."""
    r = F.col("at_risk")
    g = F.col("avg_final_grade")
    return cohort.groupBy(label).agg(
        F.count_if(r).alias("n_risk"),
        round_half_even(F.avg(F.when(r, g)), digits).alias("mean_risk"),
        F.count_if(~r).alias("n_other"),
        round_half_even(F.avg(F.when(~r, g)), digits).alias("mean_other"),
    )


def rank_labels(by_label: DataFrame, label: str = "dominant_label", metric: str = "avg_final_grade") -> DataFrame:
    """Labels ordered by a metric, best first (ties: smaller label). Runs over one row per label."""
    w = Window.orderBy(F.col(metric).desc(), F.col(label).asc())
    return by_label.select(label, metric, F.row_number().over(w).cast("int").alias("rank"))
