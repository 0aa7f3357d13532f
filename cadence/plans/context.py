"""Jobs that compare weekly patterns across grade levels, states and grade bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import context as cx
from cadence.plans.patterns import week_patterns
from cadence.plans.weekly import weekly_table
from cadence.sources import read_table, write_table
from cadence.sources.storage import scratch_path

DIM_COLUMNS = ["Student_ID", "Grade_Level", "School_ID", "State"]


def _labels(spark, data_dir, labels, weekly=None):
    return labels if labels is not None else week_patterns(spark, data_dir, weekly=weekly)


def _dim(spark, data_dir):
    return read_table(spark, data_dir, "demographics", DIM_COLUMNS)


def grade_context_distribution(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Pattern shares within each grade level, zero-filled."""
    return cx.context_distribution(_labels(spark, data_dir, labels, weekly), _dim(spark, data_dir), "Grade_Level")


def state_context_distribution(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Pattern shares within each state, zero-filled."""
    return cx.context_distribution(_labels(spark, data_dir, labels, weekly), _dim(spark, data_dir), "State")


def context_spread(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Sample deviation of each pattern's share across grade levels."""
    dist = cx.context_distribution(_labels(spark, data_dir, labels, weekly), _dim(spark, data_dir), "Grade_Level", digits=None)
    return cx.context_spread(dist)


def state_context_spread(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Sample deviation of each pattern's share across states."""
    dist = cx.context_distribution(_labels(spark, data_dir, labels, weekly), _dim(spark, data_dir), "State", digits=None)
    return cx.context_spread(dist)


def band_signatures(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Mean action mix of each pattern in K-5 versus 6-12 grades."""
    table = weekly_table(spark, data_dir, weekly=weekly)
    return cx.band_signatures(table, _labels(spark, data_dir, labels, weekly), _dim(spark, data_dir))


def signature_similarity(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Cosine of each pattern's K-5 and 6-12 action mixes."""
    sig = cx.band_signatures(
        weekly_table(spark, data_dir, weekly=weekly), _labels(spark, data_dir, labels, weekly), _dim(spark, data_dir), digits=None
    )
    return cx.signature_similarity(sig)


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean at-risk, IEP and withdrawal flags plus grade band per student."""
    dem = read_table(
        spark, data_dir, "demographics", ["Student_ID", "Grade_Level", "Withdrawn", "At_Risk_Status", "IEP_Status"]
    )
    return cx.risk_flags(dem)


def context_stability_report(
    spark: SparkSession,
    data_dir: str,
    labels: DataFrame | None = None,
    out_dir: str | None = None,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Pattern shares by grade level; also writes by state, spreads and band signatures."""
    lab = _labels(spark, data_dir, labels, weekly)
    dim = _dim(spark, data_dir)
    out_dir = out_dir or scratch_path(spark, "context-stability")
    write_table(cx.context_distribution(lab, dim, "State"), f"{out_dir}/state_distribution", fmt="csv")
    spread = cx.context_spread(cx.context_distribution(lab, dim, "Grade_Level", digits=None))
    write_table(spread, f"{out_dir}/context_spread", fmt="csv")
    by_state = cx.context_spread(cx.context_distribution(lab, dim, "State", digits=None))
    write_table(by_state, f"{out_dir}/state_context_spread", fmt="csv")
    sig = cx.band_signatures(weekly_table(spark, data_dir, weekly=weekly), lab, dim, digits=None)
    write_table(sig, f"{out_dir}/band_signatures", fmt="csv")
    write_table(cx.signature_similarity(sig), f"{out_dir}/signature_similarity", fmt="csv")
    return cx.context_distribution(lab, dim, "Grade_Level", all_labels=True)
