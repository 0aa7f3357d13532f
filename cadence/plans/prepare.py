"""Data preparation jobs: calendar, enrolment days, enriched events, subjects,
sessions from markers, interaction roles and course results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.config import SCHOOL_YEAR_END, SCHOOL_YEAR_START
from cadence.operators import prepare as pp
from cadence.sources import read_event_log, read_table


def working_days(spark: SparkSession, data_dir: str, start: str = SCHOOL_YEAR_START, end: str = SCHOOL_YEAR_END) -> DataFrame:
    """Weekdays of the school year minus holidays."""
    return pp.working_days(read_table(spark, data_dir, "holidays"), start, end)


def enrolled_days(spark: SparkSession, data_dir: str, start: str = SCHOOL_YEAR_START, end: str = SCHOOL_YEAR_END) -> DataFrame:
    """School days inside each student's enrolment, with the enrolment span."""
    cal = working_days(spark, data_dir, start, end)
    dem = read_table(spark, data_dir, "demographics", ["Student_ID", "Enrollment_Start", "Enrollment_End"])
    return pp.enrolled_days(dem, cal)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its resource category and three-bin day part."""
    return pp.enrich_events(read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"]))


def explode_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per student and listed subject, with the school stage."""
    return pp.explode_subjects(read_table(spark, data_dir, "demographics", ["Student_ID", "Grade_Level", "Subjects"]))


def marker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions recovered from Login and Logout markers."""
    return pp.marker_sessions(read_event_log(spark, data_dir))


def sender_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who opened each staff-student interaction."""
    return pp.sender_roles(read_table(spark, data_dir, "interaction_metadata"))


def course_results(spark: SparkSession, data_dir: str, min_grade: int = 60, min_completion: int = 70) -> DataFrame:
    """Course scores clamped to 0-100 with pass/fail from the thresholds."""
    return pp.course_results(read_table(spark, data_dir, "academic_outcomes"), min_grade, min_completion)
