"""Jobs that compare weekly patterns with each student's known archetype."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import agreement as ag
from cadence.operators.features import clean_events
from cadence.plans.patterns import week_patterns
from cadence.sources import read_event_log, write_table
from cadence.sources.storage import scratch_path

TRUTH_COLUMNS = ["Student_ID", "Timestamp", "Archetype"]


def first_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archetype per student: the one on their earliest event (ties: smallest value)."""
    ev = clean_events(read_event_log(spark, data_dir, TRUTH_COLUMNS))
    return ag.first_per_entity(ev, "Student_ID", "Archetype", "Timestamp", out="archetype")


def labelled_truth(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Every labelled student-week with the student's archetype."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return ag.attach_truth(lab.select("Student_ID", "week_start", "label"), first_archetype(spark, data_dir), "Student_ID", "archetype")


def cluster_archetype_contingency(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Pattern by archetype counts with row percents, zero cells included."""
    return ag.contingency(labelled_truth(spark, data_dir, labels), "label", "archetype")


def cluster_purity(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Each pattern's most common archetype and its share."""
    return ag.purity(labelled_truth(spark, data_dir, labels), "label", "archetype").select(
        "label", "dominant", "purity_pct", "n"
    )


def adjusted_rand_index(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Chance-corrected pair agreement of patterns with archetypes."""
    from cadence.functions import round_half_even

    out = ag.adjusted_rand_index(labelled_truth(spark, data_dir, labels), "label", "archetype")
    return out.select(round_half_even(out["ari"], 6).alias("ari"))


def normalized_mutual_info(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Normalised mutual information of patterns with archetypes."""
    from cadence.functions import round_half_even

    out = ag.normalized_mutual_info(labelled_truth(spark, data_dir, labels), "label", "archetype")
    return out.select(round_half_even(out["nmi"], 6).alias("nmi"))


def cluster_validation_report(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Agreement of patterns with archetypes in one row (rows, labels, classes, ARI, NMI).

    The contingency table (with row percents) and the
    purity table are written beside it.
    """
    lt = labelled_truth(spark, data_dir, labels)
    out_dir = out_dir or scratch_path(spark, "cluster-validation")
    write_table(ag.contingency(lt, "label", "archetype"), f"{out_dir}/cluster_vs_archetype", fmt="csv")
    write_table(ag.purity(lt, "label", "archetype"), f"{out_dir}/cluster_purity", fmt="csv")
    return ag.validation_summary(lt, "label", "archetype")
