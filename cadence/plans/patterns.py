"""Jobs that find weekly behaviour patterns and describe them.

The shape of a student-week is its 19 action and time-of-day counts divided
by their joint sum, z-scored over all student-weeks. Patterns are k-means
clusters of that shape, numbered by falling size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cadence.config import shape_columns
from cadence.operators import clustering as cl
from cadence.operators import features as feat
from cadence.plans.weekly import shape_table, weekly_table
from cadence.sources import read_event_log, scratch_path, stage, write_table

KEYS = ("Student_ID", "week_start")


def standardized_weeks(spark: SparkSession, data_dir: str, weekly: DataFrame | None = None) -> DataFrame:
    """Joint-sum proportions of every student-week, z-scored (population deviation)."""
    return feat.standardized_features(shape_table(spark, data_dir, weekly))


def kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 10, seed: int = 42, weekly: DataFrame | None = None
) -> DataFrame:
    """k-means pattern of every student-week (best of ``n_init`` fits, renumbered by size)."""
    std = standardized_weeks(spark, data_dir, weekly)
    labels, _ = cl.kmeans_labels(std, shape_columns(), k, n_init, seed, KEYS)
    return labels


def cluster_student_weeks(
    spark: SparkSession,
    data_dir: str,
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    weekly: DataFrame | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Every student-week with its behaviour pattern id (0 is the largest pattern).

    Publishes the labels with what is needed to label new weeks, in ``out_dir``
    (default: a fresh shared folder): ``student_week_clusters``,
    ``kmeans_model`` (MLlib format), ``scaler`` (mean and deviation of each shape
    column, one row) and ``relabel`` (model id and published id).
    """
    out = out_dir or scratch_path(spark, "student-week-clusters")
    cols = shape_columns()
    shares = feat.normalized_shape(shape_table(spark, data_dir, weekly)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(feat.scaling_stats(shares, cols).coalesce(1), f"{out}/scaler")
        scaled = feat.apply_scaling(shares, spark.read.parquet(f"{out}/scaler"), cols, keep=KEYS)
        labels, pm = cl.kmeans_labels(scaled, cols, k, n_init, seed, KEYS)
    finally:
        shares.unpersist()
    pm.model.save(f"{out}/kmeans_model")
    relabel = spark.createDataFrame(sorted(pm.relabel.items()), "model_id int, cluster int")
    write_table(relabel.coalesce(1), f"{out}/relabel")
    return spark.read.parquet(write_table(labels, f"{out}/student_week_clusters"))


def week_patterns(
    spark: SparkSession, data_dir: str, k: int = 4, n_init: int = 10, seed: int = 42, weekly: DataFrame | None = None
) -> DataFrame:
    """The pattern of each student-week as ``(Student_ID, week_start, label)``: the input of the analyses."""
    return kmeans_clusters(spark, data_dir, k, n_init, seed, weekly).withColumnRenamed("cluster", "label")


def _swept(spark, data_dir, ks, n_init, seed, sample_size, weekly):
    """All fits for every k, the sampled silhouette of the best one, and the k that wins."""
    cols = shape_columns()
    std = cl.fit_layout(standardized_weeks(spark, data_dir, weekly).select(*KEYS, *cols), KEYS)
    try:
        fits = cl.sweep_fits(std, cols, ks, n_init, seed)
        labelled = stage(cl.nearest_centres(std, cols, {f"label_{k}": fits[k][0][1] for k in ks}), "labels-per-k")
    finally:
        std.unpersist()
    found = {r["label"]: r["score"] for r in cl.silhouettes(labelled, cols, [f"label_{k}" for k in ks], sample_size, seed).collect()}
    scores = {k: found.get(f"label_{k}") for k in ks}
    return fits, scores, max(ks, key=lambda k: (scores[k] if scores[k] is not None else float("-inf"), -k))


def select_k(
    spark: SparkSession,
    data_dir: str,
    k_min: int = 2,
    k_max: int = 10,
    n_init: int = 10,
    seed: int = 42,
    sample_size: int = 10_000,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Sweep k, reporting inertia and sampled silhouette; the best silhouette is chosen (smallest k on a tie)."""
    ks = range(k_min, k_max + 1)
    fits, scores, best = _swept(spark, data_dir, ks, n_init, seed, sample_size, weekly)
    data = [(k, fits[k][0][0], scores[k], k == best) for k in ks]
    return spark.createDataFrame(data, "k int, inertia double, silhouette double, chosen boolean")


def kmeans_quality(
    spark: SparkSession,
    data_dir: str,
    k_min: int = 2,
    k_max: int = 10,
    n_init: int = 10,
    seed: int = 42,
    sample_size: int = 10_000,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Per k, how tight the patterns are and how far their centres move between restarts.

    ``centre_shift`` is the mean distance of the other restarts' centres from
    those of the best restart, each matched with one of its own: near 0, all
    restarts find the same patterns. ``chosen`` marks the k that :func:`select_k` picks.
    """
    ks = range(k_min, k_max + 1)
    fits, _, best = _swept(spark, data_dir, ks, n_init, seed, sample_size, weekly)
    data = [(k, fits[k][0][0], cl.centre_shift([centres for _, centres in fits[k]]), k == best) for k in ks]
    return spark.createDataFrame(data, "k int, inertia double, centre_shift double, chosen boolean")


def project_2d(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Principal-component coordinates of every student-week, with its pattern label."""
    std = standardized_weeks(spark, data_dir)
    pts = cl.project_2d(std, shape_columns(), KEYS)
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return pts.join(lab.select(*KEYS, "label"), list(KEYS)).select(*KEYS, "label", "x", "y")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` student-weeks drawn without replacement, reproducible from ``seed``."""
    keys = feat.active_weeks(read_event_log(spark, data_dir, ["Student_ID", "Timestamp"]), 1).select(*KEYS)
    return cl.sample_rows(stage(keys, "student-weeks"), n, seed)


def cluster_profiles(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Size, share, mean volumes and mean action and time mix of each pattern."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return cl.cluster_profiles(weekly_table(spark, data_dir), lab)


def top_lift_features(spark: SparkSession, data_dir: str, labels: DataFrame | None = None, n: int = 6) -> DataFrame:
    """The ``n`` most over-represented shape features of each pattern."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return cl.top_lift_features(weekly_table(spark, data_dir), lab, n)


def cluster_inertia(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    """Within-pattern sum of squared distances in standardised shape space."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    std = standardized_weeks(spark, data_dir).join(lab.select(*KEYS, "label"), list(KEYS))
    return cl.inertia(std, shape_columns(), "label")


def silhouette_score(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, sample_size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Mean Euclidean silhouette of the patterns on a seeded sample of student-weeks."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    std = standardized_weeks(spark, data_dir).join(lab.select(*KEYS, "label"), list(KEYS))
    return cl.silhouette(stage(std, "labelled-weeks"), shape_columns(), "label", sample_size, seed)


def silhouette_score_full(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None, weekly: DataFrame | None = None
) -> DataFrame:
    """Exact silhouette of the patterns over every student-week, to check the sampled one against."""
    lab = labels if labels is not None else week_patterns(spark, data_dir, weekly=weekly)
    std = standardized_weeks(spark, data_dir, weekly).join(lab.select(*KEYS, "label"), list(KEYS))
    return cl.full_silhouette(std, shape_columns())


def cluster_names(
    spark: SparkSession, data_dir: str, names: Mapping[int, str], labels: DataFrame | None = None
) -> DataFrame:
    """Student-weeks per pattern with a readable name ('Cluster <id>' when unnamed)."""
    lab = labels if labels is not None else week_patterns(spark, data_dir)
    return cl.label_names(lab, names)
