"""Jobs that turn the raw activity log into weekly features and their summaries.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table
per name (``activity_logs.parquet`` and so on). Each reads only the columns
it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import shape_columns
from cadence.operators import features as feat
from cadence.sources import MissingColumnsError, read_event_log, read_table, scratch_path
from cadence.sources.storage import publish, published, stage
from cadence.streaming import weekly as streaming_weekly

LOG_COLUMNS = ["Student_ID", "Timestamp", "Session_ID", "Action_Type"]


def weekly_table(
    spark: SparkSession, data_dir: str, min_actions: int = 1, weekly: DataFrame | None = None
) -> DataFrame:
    """The weekly feature table: ``weekly`` if one is given, else built from the log in ``data_dir``."""
    if weekly is not None:
        return weekly.where(F.col("total_actions") >= min_actions)
    return feat.weekly_features(read_event_log(spark, data_dir, LOG_COLUMNS), min_actions=min_actions)


def shape_table(spark: SparkSession, data_dir: str, weekly: DataFrame | None = None) -> DataFrame:
    """The counts that make up the shape of each student-week, written once; from ``weekly``, if given.

    Scaling reads the table twice: for the moments and for the rows.
    """
    if weekly is not None:
        return weekly
    counts = feat.weekly_counts(read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"]))
    return stage(counts.select("Student_ID", "week_start", *shape_columns()), "weekly-shapes")


def build_weekly_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One behaviour vector per student and week (action counts, time bins, sessions, days, volume).

    Publishes the table at ``out_path`` (default: a fresh shared folder),
    partitioned by ``week_start`` and sorted by student, and returns it as
    :func:`read_weekly_features` does. Publishing again replaces the rows that
    readers see. Jobs that take ``weekly`` start from it instead of the log.
    """
    table = weekly_table(spark, data_dir)
    out = out_path or scratch_path(spark, "weekly-features")
    # Tasks write few weeks each; the student's part keeps a busy week from landing in one task.
    part = F.pmod(F.xxhash64("Student_ID"), F.lit(16))
    placed = table.repartition("week_start", part).sortWithinPartitions("week_start", "Student_ID")
    publish(placed, out, partition_by=("week_start",))
    return read_weekly_features(spark, out)


def read_weekly_features(spark: SparkSession, path: str) -> DataFrame:
    """The weekly table published at ``path``, or a plain Parquet one; fails when it has no feature columns."""
    table = published(spark, path)
    if table is None:
        table = spark.read.parquet(path)
    if not any("__" in c for c in table.columns):
        raise MissingColumnsError(f"{path} has no feature columns")
    keys = ["Student_ID", "week_start"]
    return table.select(*keys, *[c for c in table.columns if c not in keys])


def published_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly table published to a fresh shared folder and read back from its files alone."""
    path = scratch_path(spark, "weekly-features")
    build_weekly_features(spark, data_dir, path)
    return read_weekly_features(spark, path)


def weekly_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student-week count of each behavioural action, wide and zero-filled."""
    return feat.weekly_action_counts(read_event_log(spark, data_dir, LOG_COLUMNS))


def weekly_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student-week count of all events in four wall-clock time bins."""
    return feat.weekly_time_counts(read_event_log(spark, data_dir, LOG_COLUMNS))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student-week distinct sessions, distinct days and event count."""
    return feat.weekly_volume(read_event_log(spark, data_dir, LOG_COLUMNS))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed event with hour, date, Monday week start and time-of-day bin."""
    return feat.calendar_parts(read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"]))


def filter_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the 15 behavioural actions only, all columns unchanged."""
    return feat.filter_actions(read_event_log(spark, data_dir))


def active_weeks(spark: SparkSession, data_dir: str, min_actions: int = 3) -> DataFrame:
    """Student-weeks with at least ``min_actions`` events."""
    return feat.active_weeks(read_event_log(spark, data_dir, ["Student_ID", "Timestamp"]), min_actions)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, students, span and weeks per student of the weekly panel."""
    ev = read_event_log(spark, data_dir, ["Student_ID", "Timestamp"])
    return feat.panel_summary(feat.active_weeks(ev, 1))


def action_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total of each behavioural action over the whole log, ranked."""
    return feat.action_totals(read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"]))


def time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all events in each time-of-day bin."""
    return feat.time_distribution(read_event_log(spark, data_dir, ["Student_ID", "Timestamp"]))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows and distinct students, grades, schools and states."""
    ev = read_event_log(spark, data_dir, ["Student_ID", "Timestamp"])
    keys = feat.active_weeks(ev, 1)
    dem = read_table(spark, data_dir, "demographics", ["Student_ID", "Grade_Level", "School_ID", "State"])
    return feat.distinct_counts(keys, dem)


def normalized_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student-week's 19 action and time counts as shares of their joint total."""
    counts = feat.weekly_counts(read_event_log(spark, data_dir, ["Student_ID", "Timestamp", "Action_Type"]))
    return feat.normalized_shape(counts)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly proportions z-scored over all student-weeks; constant columns become 0."""
    return feat.standardized_features(shape_table(spark, data_dir))


def student_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-year profile per student: action mix, time mix, volumes, active weeks."""
    return feat.entity_profile(weekly_table(spark, data_dir))


def stream_weekly_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weekly table maintained by the streaming job over the log files of ``data_dir``.

    Every file named ``activity_logs*.parquet`` in ``data_dir`` is a part of
    the log; files that appear later are picked up by the next run, and
    re-running with the same ``out_dir`` resumes from the saved progress.
    """
    return streaming_weekly.stream_weekly_features(spark, f"{data_dir.rstrip('/')}/activity_logs*.parquet", out_dir)
