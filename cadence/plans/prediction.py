"""Jobs that predict passing from the first weeks of activity and score the predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import shape_columns
from cadence.operators import clustering as cl
from cadence.operators import features as feat
from cadence.operators import outcomes as oc
from cadence.operators import prediction as pr
from cadence.plans.outcomes import pass_label
from cadence.plans.patterns import KEYS, week_patterns
from cadence.plans.weekly import shape_table
from cadence.sources import read_event_log, read_table, scratch_path, stage, write_table

EVENT_COLUMNS = ["Student_ID", "Timestamp", "Session_ID", "Action_Type", "Duration_Seconds"]


def _values(dominant: DataFrame) -> list[int]:
    """The patterns that occur: one per label, so few."""
    return sorted(r[0] for r in dominant.select("dominant_label").distinct().collect() if r[0] is not None)


def early_volume(spark: SparkSession, data_dir: str, n_weeks: int = 4, log: str = "activity_logs") -> DataFrame:
    """Logins, events, sessions, days, seconds and seconds per session over each student's first weeks."""
    return pr.early_volume(read_table(spark, data_dir, log, EVENT_COLUMNS), n_weeks)


def relative_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active student-week numbered by calendar weeks since the student's first active week."""
    keys = feat.active_weeks(read_event_log(spark, data_dir, ["Student_ID", "Timestamp"]), 1)
    return pr.relative_week(keys)


def early_dominant_cluster(spark: SparkSession, data_dir: str, labels: DataFrame | None = None, n_weeks: int = 4) -> DataFrame:
    """Each student's most frequent weekly pattern within their first weeks of activity."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return pr.early_dominant_label(lab, n_weeks)


def one_hot_dominant(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, n_weeks: int = 4, values: Sequence[int] | None = None
) -> DataFrame:
    """Early volume plus one indicator column per dominant early pattern (``values``: those that occur)."""
    dominant = early_dominant_cluster(spark, data_dir, labels, n_weeks)
    j = early_volume(spark, data_dir, n_weeks).join(dominant, "Student_ID")
    return pr.one_hot(j, "dominant_label", _values(dominant) if values is None else values)


def training_table(spark: SparkSession, data_dir: str, n_weeks: int = 4) -> DataFrame:
    """Early volume features with the pass label; incomplete students dropped."""
    return pr.training_table(early_volume(spark, data_dir, n_weeks), pass_label(spark, data_dir).select("Student_ID", "passed"))


def stratified_split(spark: SparkSession, data_dir: str, n_weeks: int = 4, seed: int = 42) -> DataFrame:
    """Exact 75/25 split of the training students that keeps class shares.

    The split reads the per-student table several times (class counts, hash
    buckets, ranks), so it is written once to the shared folder instead of
    re-aggregating the event log for every read.
    """
    t = stage(training_table(spark, data_dir, n_weeks), "training-table")
    return pr.stratified_split(t, "passed", 0.25, seed).select("Student_ID", "passed", "is_test")


def balanced_weights(spark: SparkSession, data_dir: str, n_weeks: int = 4, seed: int = 42) -> DataFrame:
    """Class-balancing weight of every training student."""
    split = stratified_split(spark, data_dir, n_weeks, seed)
    return pr.balanced_weights(split.where(~F.col("is_test")), "passed").select("Student_ID", "passed", "weight")


def forest_scores(
    spark: SparkSession, data_dir: str, n_weeks: int = 4, trees: int = 300, seed: int = 42
) -> DataFrame:
    """Held-out pass probability of each test student from a class-weighted forest on early volume."""
    t = training_table(spark, data_dir, n_weeks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = pr.stratified_split(t, "passed", 0.25, seed)
        scored, _ = pr.fit_and_score(t, list(pr.VOLUME_FEATURES), split, "passed", trees, seed)
    finally:
        t.unpersist()
    return scored.select("Student_ID", "passed", "prediction", "score")


def fit_early_warning(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    n_weeks: int = 4,
    trees: int = 300,
    seed: int = 42,
    log: str = "prior_activity_logs",
    outcomes: str = "prior_academic_outcomes",
) -> str:
    """Fit a forest on a finished school year and save it at ``model_path``, for :func:`early_warning_scores`."""
    passed = oc.pass_label(read_table(spark, data_dir, outcomes, ["Student_ID", "Pass_Fail"])).select("Student_ID", "passed")
    table = stage(pr.training_table(early_volume(spark, data_dir, n_weeks, log), passed), "early-warning-training")
    train = pr.balanced_weights(pr.fit_sample(table, seed=seed))
    pr.fit_forest(train, list(pr.VOLUME_FEATURES), trees=trees, seed=seed).write().save(model_path)
    return model_path


def early_warning_scores(
    spark: SparkSession,
    data_dir: str,
    n_weeks: int = 4,
    trees: int = 300,
    seed: int = 42,
    model_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Pass probability of every student of the running year after their first weeks of activity.

    The model at ``model_path`` comes from :func:`fit_early_warning`; without one,
    it is fitted on the tables of the year before. Results of the running year
    are only read for the report (accuracy, F1 and AUC) at ``report_path``, by
    default a fresh shared folder.
    """
    if model_path is None:
        model_path = fit_early_warning(spark, data_dir, scratch_path(spark, "early-warning"), n_weeks, trees, seed)
    model = RandomForestClassificationModel.load(model_path)
    now = early_volume(spark, data_dir, n_weeks)
    scored = stage(pr.score(model, now, list(pr.VOLUME_FEATURES), ("Student_ID",)), "early-warning-scores")
    known = scored.join(pass_label(spark, data_dir).select("Student_ID", "passed"), "Student_ID")
    write_table(pr.evaluate(known).coalesce(1), report_path or scratch_path(spark, "early-warning-report"))
    return scored.select("Student_ID", F.col("score").alias("pass_score"), "prediction")


def early_prediction(
    spark: SparkSession,
    data_dir: str,
    labels: DataFrame | None = None,
    weeks=(4, 8),
    trees: int = 300,
    seed: int = 42,
    label_values: Sequence[int] | None = None,
    cluster_model_name: str = "volume+cluster",
    out_path: str | None = None,
    sessions: DataFrame | None = None,
) -> DataFrame:
    """Held-out accuracy, F1 and AUC per early window, with and without the dominant pattern.

    Both models of a window share one stratified split of the same students.
    The second one has an indicator per pattern (``label_values``: those that
    occur). The results are written to ``out_path`` (default: a fresh shared folder).
    ``sessions`` are the rows of ``session_volume``, if they are there already.
    """
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    if sessions is None:
        sessions = pr.session_volume(read_event_log(spark, data_dir, EVENT_COLUMNS))
    passed = pass_label(spark, data_dir).select("Student_ID", "passed")
    parts = []
    for n in weeks:
        vol = pr.early_session_volume(sessions, n)
        dominant = pr.early_dominant_label(lab, n)
        values = _values(dominant) if label_values is None else label_values
        dom = pr.one_hot(dominant, "dominant_label", values)
        table = pr.training_table(vol.join(dom, "Student_ID"), passed).persist(StorageLevel.MEMORY_AND_DISK)
        models = {
            "volume": list(pr.VOLUME_FEATURES),
            cluster_model_name: list(pr.VOLUME_FEATURES) + [f"ind_{v}" for v in values],
        }
        try:
            split = pr.stratified_split(table, "passed", 0.25, seed)
            for name, cols in models.items():
                scored, _ = pr.fit_and_score(table, cols, split, "passed", trees, seed)
                m = pr.evaluate(scored)
                parts.append(
                    m.select(F.lit(n).cast("int").alias("weeks"), F.lit(name).alias("model"), "accuracy", "f1", "auc")
                )
        finally:
            table.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return spark.read.parquet(write_table(out.coalesce(1), out_path or scratch_path(spark, "early-prediction")))


def early_window_patterns(
    spark: SparkSession,
    data_dir: str,
    n_weeks: int = 8,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Weekly patterns fitted only on each student's first ``n_weeks`` weeks.

    Scaling moments and centres come from early weeks alone, so no later
    activity leaks into the labels used by early prediction.
    """
    weekly = shape_table(spark, data_dir, weekly)
    rel = pr.relative_week(weekly.select(*KEYS)).where(F.col("week_idx") < n_weeks)
    early = weekly.join(rel.select(*KEYS), list(KEYS))
    std = feat.standardized_features(early)
    labels, _ = cl.kmeans_labels(std, shape_columns(), k, n_init, seed, KEYS, out="label")
    return labels


def cluster_on_early_window(
    spark: SparkSession, data_dir: str, weeks=(4, 8), trees: int = 300, seed: int = 42, k: int = 4
) -> DataFrame:
    """Early prediction whose patterns are fitted, for each window, on the weeks of that window only.

    The log is read once for the weeks and once for the volumes; all windows start from these tables.
    """
    shapes = shape_table(spark, data_dir)
    sessions = pr.session_volume(read_event_log(spark, data_dir, EVENT_COLUMNS))
    parts = []
    for n in weeks:
        labels = early_window_patterns(spark, data_dir, n, k, seed=seed, weekly=shapes)
        name = "volume+early_cluster"
        parts.append(
            early_prediction(spark, data_dir, labels, (n,), trees, seed, tuple(range(k)), name, sessions=sessions)
        )
    return reduce(DataFrame.unionByName, parts)
