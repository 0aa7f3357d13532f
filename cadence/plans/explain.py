"""Jobs that explain which whole-year behaviours drive passing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import action_columns, time_columns
from cadence.operators import explain as ex
from cadence.operators import features as feat
from cadence.operators import prediction as pr
from cadence.plans.outcomes import pass_label
from cadence.plans.weekly import weekly_table
from cadence.sources import stage, write_table
from cadence.sources.storage import scratch_path

# Whole-year profile features: action mix, time mix, three volumes and the number of active weeks.
PROFILE_FEATURES = tuple(action_columns() + time_columns() + ["total_actions", "n_sessions", "active_days", "n_weeks"])


def profile_table(spark: SparkSession, data_dir: str, weekly: DataFrame | None = None) -> DataFrame:
    """Student profiles joined to the pass label; built from the published table ``weekly``, if given."""
    prof = feat.entity_profile(weekly_table(spark, data_dir, weekly=weekly))
    return prof.join(pass_label(spark, data_dir).select("Student_ID", "passed"), "Student_ID")


def _fit(spark, data_dir, cols, trees, seed, weekly=None):
    # Profiles are written once to the shared folder: the split, the fit and
    # the explanations all read them, and nothing stays cached afterwards.
    table = stage(profile_table(spark, data_dir, weekly), "profiles")
    split = pr.stratified_split(table, "passed", 0.25, seed)
    data = stage(table.join(split.select("Student_ID", "is_test"), "Student_ID"), "profiles-split")
    train = pr.balanced_weights(data.where(~F.col("is_test")), "passed")
    model = pr.fit_forest(train, list(cols), "passed", "weight", trees, seed)
    return model, data.where(F.col("is_test")), data


def whole_year_prediction(
    spark: SparkSession, data_dir: str, trees: int = 400, seed: int = 42, cols=PROFILE_FEATURES, weekly: DataFrame | None = None
) -> DataFrame:
    """How well whole-year behaviour predicts passing: the held-out AUC of the model behind the importances."""
    model, test, data = _fit(spark, data_dir, cols, trees, seed, weekly)
    scored = stage(pr.score(model, test, cols, ("Student_ID", "passed")), "forest-scores")  # the AUC reads them several times
    size = data.agg(F.count(F.lit(1)).alias("n_students"), (100 * F.avg("passed")).alias("pass_pct"))
    return size.join(F.broadcast(pr.roc_auc(scored, digits=None)), how="cross")


def gini_importance(
    spark: SparkSession, data_dir: str, trees: int = 400, seed: int = 42, cols=PROFILE_FEATURES, weekly: DataFrame | None = None
) -> DataFrame:
    """Impurity-based importance of each profile feature in a class-weighted forest."""
    model, _, _ = _fit(spark, data_dir, cols, trees, seed, weekly)
    return ex.gini_importance(model, cols)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = 400,
    seed: int = 42,
    repeats: int = 10,
    cols=PROFILE_FEATURES,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Mean drop in held-out accuracy when each profile feature is shuffled."""
    model, test, _ = _fit(spark, data_dir, cols, trees, seed, weekly)
    return ex.permutation_importance(model, test, cols, "passed", repeats, seed)


def shap_importance(
    spark: SparkSession, data_dir: str, trees: int = 400, seed: int = 42, cols=PROFILE_FEATURES, weekly: DataFrame | None = None
) -> DataFrame:
    """Mean absolute TreeSHAP value of each profile feature over all test students."""
    model, test, _ = _fit(spark, data_dir, cols, trees, seed, weekly)
    return ex.shap_importance(ex.shap_values(model, test, cols))


def effect_direction(
    spark: SparkSession, data_dir: str, cols=PROFILE_FEATURES, weekly: DataFrame | None = None
) -> DataFrame:
    """Pass rate in the lowest versus highest third of each profile feature (exact quantiles).

    The exact quantiles read the per-student table several times (value
    counts, cut points, ranks, group rates), so it is written once to the
    shared folder instead of re-aggregating the event log for each read.
    """
    return ex.effect_direction(stage(profile_table(spark, data_dir, weekly), "profile-table"), cols)


def effect_direction_approx(
    spark: SparkSession,
    data_dir: str,
    cols=PROFILE_FEATURES[:-1],
    accuracy: int = 10_000,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Effect direction with approximate quantiles, for very many students; by default without ``n_weeks``."""
    return ex.effect_direction(profile_table(spark, data_dir, weekly), cols, approx_accuracy=accuracy)


def behaviour_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = 400,
    seed: int = 42,
    repeats: int = 10,
    cols=PROFILE_FEATURES,
    out_dir: str | None = None,
    top: int = 8,
    weekly: DataFrame | None = None,
) -> DataFrame:
    """Impurity and permutation importance of every profile feature, side by side.

    The table is also written to ``out_dir`` (by default a fresh shared
    folder), with the effect direction of the ``top`` features.
    """
    model, test, data = _fit(spark, data_dir, cols, trees, seed, weekly)
    gini = ex.gini_importance(model, cols)
    perm = ex.permutation_importance(model, test, cols, "passed", repeats, seed).select("feature", "permutation")
    table = stage(gini.join(perm, "feature").select("feature", "gini", "permutation"), "importance-table")
    out_dir = out_dir or scratch_path(spark, "importance")
    write_table(table.orderBy(F.col("permutation").desc(), "feature"), f"{out_dir}/importance", fmt="csv")
    top_feats = [r["feature"] for r in table.orderBy(F.col("permutation").desc(), "feature").limit(top).collect()]
    write_table(ex.effect_direction(data, top_feats), f"{out_dir}/effect_direction", fmt="csv")
    return table
