"""Jobs that measure how stable weekly patterns are from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import stability as st
from cadence.operators.features import active_weeks
from cadence.operators.outcomes import dominant_label
from cadence.plans.patterns import week_patterns
from cadence.sources import read_event_log, write_table
from cadence.sources.storage import scratch_path, stage


def _labels(spark, data_dir, labels):
    return labels if labels is not None else week_patterns(spark, data_dir)


def _keys(spark, data_dir):
    return active_weeks(read_event_log(spark, data_dir, ["Student_ID", "Timestamp"]), 1)


def adjacent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active week paired with the next week in which anyone was active."""
    return st.adjacent_weeks(_keys(spark, data_dir))


def common_students(
    spark: SparkSession,
    data_dir: str,
    week_a: str = "2025-10-06",
    week_b: str = "2025-10-13",
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Students active in both given weeks; of a published ``weekly`` table only those two weeks are read."""
    return st.common_entities(_keys(spark, data_dir) if weekly is None else weekly, week_a, week_b)


def next_label(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Each student-week with the student's next labelled week, label and gap."""
    return st.next_label(_labels(spark, data_dir, labels))


def weekly_stability(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """ARI and retention between each week and the next observed week."""
    return st.weekly_stability(_labels(spark, data_dir, labels))


def stability_summary(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Mean, spread and range of week-to-week ARI and mean retention."""
    return st.stability_summary(st.weekly_stability(_labels(spark, data_dir, labels), digits=None))


def transition_matrix(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Row-percent moves between patterns of consecutive calendar weeks."""
    return st.transition_matrix(_labels(spark, data_dir, labels))


def cluster_stickiness(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Share of 7-day moves that keep the same pattern."""
    return st.stickiness(_labels(spark, data_dir, labels))


def temporal_stability_report(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Week-pair stability table; also writes the summary and the 7-day transition matrix."""
    lab = _labels(spark, data_dir, labels)
    out_dir = out_dir or scratch_path(spark, "temporal-stability")
    write_table(st.stability_summary(st.weekly_stability(lab, digits=None)), f"{out_dir}/stability_summary", fmt="csv")
    write_table(st.transition_matrix(lab), f"{out_dir}/transition_matrix", fmt="csv")
    return st.weekly_stability(lab)


def year_over_year_stability(
    spark: SparkSession, last_year: DataFrame, this_year: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Whether returning students keep last year's dominant pattern; also writes the moves between patterns.

    Both years' weekly labels must come from one numbering of the patterns.
    """
    moves = stage(st.period_moves(dominant_label(last_year), dominant_label(this_year)), "year-moves")
    write_table(st.move_shares(moves), f"{out_dir or scratch_path(spark, 'year-over-year')}/moves", fmt="csv")
    return st.period_stability(moves)
