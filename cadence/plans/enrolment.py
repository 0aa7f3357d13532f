"""Jobs on enrolment and on the identity of students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import enrolment, pseudonyms
from cadence.plans.patterns import week_patterns
from cadence.sources import read_table, scratch_path, write_table

STUDENT_TABLES = (
    "activity_logs",
    "demographics",
    "academic_outcomes",
    "interaction_metadata",
    "prior_activity_logs",
    "prior_academic_outcomes",
)


def withdrawal_by_pattern(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """How long students of each early behaviour pattern stay enrolled."""
    people = read_table(spark, data_dir, "demographics", ["Student_ID", "Enrollment_End", "Withdrawn"])
    return enrolment.withdrawal_by_pattern(labels if labels is not None else week_patterns(spark, data_dir), people)


def pseudonymized_tables(spark: SparkSession, data_dir: str, secret: bytes, out_dir: str | None = None) -> DataFrame:
    """Copies of all student tables with keyed pseudonyms for ids, in ``out_dir``; returns the activity log.

    ``out_dir`` (default: a fresh shared folder) gets one Parquet table per name.
    """
    out = out_dir or scratch_path(spark, "pseudonymized")
    for name in STUDENT_TABLES:
        write_table(pseudonyms.pseudonymize(read_table(spark, data_dir, name), secret), f"{out}/{name}.parquet")
    return spark.read.parquet(f"{out}/activity_logs.parquet")
