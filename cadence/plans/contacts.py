"""Jobs that relate staff contacts to weekly behaviour patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import contacts as ct
from cadence.plans.outcomes import pass_label
from cadence.plans.patterns import week_patterns
from cadence.sources import read_event_log, read_table


def interaction_contact_by_cluster(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Staff contacts per student-week for each weekly behaviour pattern."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    inter = read_table(spark, data_dir, "interaction_metadata", ["Student_ID", "Interaction_Type", "Timestamp"])
    return ct.contacts_by_label(lab, inter)


def feedback_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how soon passing and failing students act on staff contacts."""
    inter = read_table(spark, data_dir, "interaction_metadata", ["Student_ID", "Interaction_Type", "Timestamp"])
    events = read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"])
    return ct.feedback_follow_up(inter, events, pass_label(spark, data_dir))
