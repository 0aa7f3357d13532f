"""Jobs that relate each student's dominant weekly pattern to course outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import outcomes as oc
from cadence.operators.regression import label_effects
from cadence.plans.patterns import week_patterns
from cadence.sources import read_table, write_table
from cadence.sources.storage import scratch_path

OUTCOME_COLUMNS = ["Student_ID", "Final_Grade", "Quiz_Average", "Course_Completion_Percentage", "Pass_Fail"]


def _labels(spark, data_dir, labels, weekly=None):
    return labels if labels is not None else week_patterns(spark, data_dir, weekly=weekly)


def _outcomes(spark, data_dir):
    return read_table(spark, data_dir, "academic_outcomes", OUTCOME_COLUMNS)


def _dim(spark, data_dir):
    return read_table(spark, data_dir, "demographics", ["Student_ID", "At_Risk_Status", "IEP_Status"])


def dominant_cluster(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Each student's most frequent weekly pattern (ties: the one reached first)."""
    return oc.dominant_label(_labels(spark, data_dir, labels, weekly))


def student_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean course outcomes and pass share per student."""
    return oc.student_outcomes(_outcomes(spark, data_dir))


def pass_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary pass label per student and the overall base rate."""
    return oc.pass_label(read_table(spark, data_dir, "academic_outcomes", ["Student_ID", "Pass_Fail"]))


def outcomes_by_cluster(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Mean student outcomes for each dominant pattern."""
    return oc.outcomes_by_label(dominant_cluster(spark, data_dir, labels, weekly), student_outcomes(spark, data_dir))


def grade_anova_by_cluster(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """One-way ANOVA of students' mean final grade across dominant patterns."""
    j = dominant_cluster(spark, data_dir, labels, weekly).join(student_outcomes(spark, data_dir), "Student_ID")
    return oc.anova(j, "dominant_label", "avg_final_grade")


def outcome_cohort(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Dominant pattern, outcome means and risk flags per student."""
    return oc.outcome_cohort(
        dominant_cluster(spark, data_dir, labels, weekly), student_outcomes(spark, data_dir), _dim(spark, data_dir)
    )


def risk_stratified_outcomes(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Mean final grade per dominant pattern, split by the at-risk flag."""
    return oc.risk_stratified(outcome_cohort(spark, data_dir, labels, weekly))


def outcome_regression(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """How far each dominant pattern goes with higher or lower grades, given at-risk and special-education status."""
    return label_effects(outcome_cohort(spark, data_dir, labels, weekly), "avg_final_grade")


def rank_clusters(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Dominant patterns by the mean final grade of their students, best first."""
    j = dominant_cluster(spark, data_dir, labels, weekly).join(student_outcomes(spark, data_dir), "Student_ID")
    per = j.groupBy("dominant_label").agg(F.avg("avg_final_grade").alias("avg_final_grade"))
    return oc.rank_labels(per)


def outcome_association_report(
    spark: SparkSession,
    data_dir: str,
    labels: DataFrame | None = None,
    out_dir: str | None = None,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Outcomes per dominant pattern; also writes the ANOVA and the risk strata."""
    out_dir = out_dir or scratch_path(spark, "outcome-association")
    write_table(grade_anova_by_cluster(spark, data_dir, labels, weekly), f"{out_dir}/grade_anova", fmt="csv")
    write_table(risk_stratified_outcomes(spark, data_dir, labels, weekly), f"{out_dir}/risk_strata", fmt="csv")
    return outcomes_by_cluster(spark, data_dir, labels, weekly)
