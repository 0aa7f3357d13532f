"""Job that relates how students study to their grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import signals as sg
from cadence.sources import read_event_log, read_table


def success_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each study signal with students' mean final grade."""
    events = read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"])
    contacts = read_table(spark, data_dir, "interaction_metadata", ["Student_ID"])
    results = read_table(spark, data_dir, "academic_outcomes", ["Student_ID", "Final_Grade"])
    grades = results.groupBy("Student_ID").agg(F.avg("Final_Grade").alias("grade"))
    return sg.correlation_with(sg.study_signals(events, contacts).join(grades, "Student_ID"), sg.SIGNALS, "grade")
