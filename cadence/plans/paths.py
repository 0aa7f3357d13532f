"""Jobs on the order in which students act."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import paths
from cadence.plans.outcomes import pass_label
from cadence.plans.weekly import LOG_COLUMNS
from cadence.sources import read_event_log


def navigation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each behavioural action directly follows another within a student's day."""
    return paths.navigation_flow(read_event_log(spark, data_dir, LOG_COLUMNS))


def transition_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which steps from one action to the next go most with passing or failing."""
    return paths.transition_signals(read_event_log(spark, data_dir, LOG_COLUMNS), pass_label(spark, data_dir))


def frequent_day_paths(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Paths of three or more actions that at least ``percent`` of all study days share."""
    return paths.frequent_day_paths(read_event_log(spark, data_dir, LOG_COLUMNS), percent)
