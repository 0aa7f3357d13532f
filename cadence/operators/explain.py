"""Which behaviours drive a forest's predictions: impurity, permutation and
TreeSHAP importances, and the direction of each feature's effect.

Permutation importance is one Spark job: each test row gets, for every
(feature, repeat) pair, the value of the row whose hash rank in that pair equals
its own rank. Only those single values are shuffled. A tree is then followed again
only for the features that a row meets in it, and from where it meets them.

TreeSHAP (Lundberg, Erion and Lee, 2018, path-dependent) runs in ``applyInPandas``
over blocks of test rows times groups of trees. It visits each node once for all
rows of a block. Each task is sent the node
arrays of its own trees, read from the saved model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions import round_half_even
from cadence.operators.common import bucketed_rank, exact_quantiles, md5_key
from cadence.sources.storage import scratch_path


def gini_importance(model: RandomForestClassificationModel, cols: Sequence[str]) -> DataFrame:
    """Mean impurity decrease of each feature, normalised to sum to 1 (one row per feature)."""
    imp = model.featureImportances.toArray()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(c, float(imp[i])) for i, c in enumerate(cols)], "feature string, gini double")


def permutation_importance(
    model: RandomForestClassificationModel,
    test: DataFrame,
    cols: Sequence[str],
    label: str = "passed",
    repeats: int = 10,
    seed: int = 42,
    entity: str = "Student_ID",
) -> DataFrame:
    """Mean drop in test accuracy when one feature is shuffled among the test rows.

    One row per feature: ``permutation`` (mean over ``repeats`` of baseline
    minus shuffled accuracy) and ``std`` (their population deviation).
    """
    cols = list(cols)
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    base = test.select(entity, F.col(label).cast("int").alias("_y"), arr.alias("_x"))
    base = bucketed_rank(base.withColumn("_h", md5_key(seed, F.col(entity))), [], "_h", tie=[entity], out="_own").drop("_h")
    # Only (feature, repeat, rank, value) is shuffled; a row gets all its new values in one array.
    values = base.select(entity, F.posexplode("_x").alias("_f", "_v"))
    values = values.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_r"))
    hashed = values.withColumn("_h", md5_key(seed, F.col("_f"), F.col("_r"), F.col(entity)))
    donors = bucketed_rank(hashed, ["_f", "_r"], "_h", tie=[entity], out="_own")
    given = donors.groupBy("_own").agg(F.array_sort(F.collect_list(F.struct("_f", "_r", "_v"))).alias("_given"))
    context = test.sparkSession.sparkContext
    rows = base.join(given, "_own").select("_y", "_x", F.col("_given._v").alias("_given"))
    rows = rows.repartition(3 * context.defaultParallelism)  # few bytes, but much work
    trees = context.broadcast(forest_trees(model).orderBy("tree").toArrow().to_pandas().to_dict("records"))
    names = np.repeat(np.array(cols, dtype=object), repeats)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 1000):
                part = pdf[at : at + 1000]
                y, x = part["_y"].to_numpy(), np.stack(part["_x"])
                before, after = _predictions(trees.value, x, np.stack(part["_given"]).reshape(*x.shape, repeats))
                right = (after == y[:, None, None]).sum(0).reshape(-1)
                repeat = np.tile(np.arange(repeats), len(cols))
                yield pd.DataFrame({"feature": names, "_r": repeat, "_right": right, "_base": (before == y).sum(), "_n": len(part)})

    hits = rows.mapInPandas(run, "feature string, _r int, _right bigint, _base bigint, _n bigint")
    drop = F.sum("_base") / F.sum("_n") - F.sum("_right") / F.sum("_n")
    per = hits.groupBy("feature", "_r").agg(drop.alias("_drop")).groupBy("feature")
    return per.agg(F.avg("_drop").alias("permutation"), F.stddev_pop("_drop").alias("std"))


def _descend(tree: dict[str, np.ndarray], at: np.ndarray, value) -> np.ndarray:
    """Move all of ``at`` from their nodes down to leaves; ``value(i, f)``: what those numbered ``i`` have for features ``f``."""
    going = np.arange(len(at))
    while len(going := going[tree["left"][at[going]] >= 0]):
        node = at[going]
        goes_left = value(going, tree["feature"][node]) <= tree["thr"][node]
        at[going] = np.where(goes_left, tree["left"][node], tree["right"][node])
    return at


def _predictions(forest: Sequence[dict[str, np.ndarray]], x: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forest's class for each row of ``x``, and with each value of ``given`` (row, feature, repeat) in its place."""
    votes, new_votes = np.zeros((2, len(x))), np.zeros((2, *given.shape))
    for tree in forest:
        leaf, met = np.zeros(len(x), dtype=int), np.full(x.shape, -1)

        def own(i: np.ndarray, f: np.ndarray) -> np.ndarray:
            met[i, f] = np.where(met[i, f] < 0, leaf[i], met[i, f])  # the first node that asks for the feature
            return x[i, f]

        _descend(tree, leaf, own)
        row, feature = np.nonzero(met >= 0)
        start, row_of, swapped = (np.repeat(v, given.shape[2]) for v in (met[row, feature], row, feature))
        new = given[row, feature].reshape(-1)
        moved = _descend(tree, start, lambda i, f: np.where(f == swapped[i], new[i], x[row_of[i], f]))
        new_leaf = np.broadcast_to(leaf[:, None, None], given.shape).copy()
        new_leaf[row, feature] = moved.reshape(len(row), given.shape[2])
        for total, new_total, share in zip(votes, new_votes, (tree["other"], tree["value"])):
            total += share[leaf]
            new_total += share[new_leaf]
    return (votes[1] > votes[0]).astype(int), (new_votes[1] > new_votes[0]).astype(int)


def forest_trees(model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree with its nodes as arrays: children, feature, threshold, cover and the shares of both classes.

    The model is saved under the shared working folder and its node table read
    back; Python has no other public access to the fitted nodes. A tree has a bounded number of nodes (see ``fit_forest``).
    """
    spark = SparkSession.getActiveSession()
    path = scratch_path(spark, "forest")
    model.write().save(path)
    node, stats = F.col("nodeData"), F.col("nodeData.impurityStats")
    cover = F.aggregate(stats, F.lit(0.0), lambda total, x: total + x)
    leaf = node["leftChild"] < 0
    fields = {
        "id": node["id"],
        "left": node["leftChild"],
        "right": node["rightChild"],
        "feature": node["split"]["featureIndex"],
        "thr": F.when(leaf, 0.0).otherwise(F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0))),
        "cover": cover,
        "other": F.coalesce(F.try_divide(F.get(stats, F.lit(0)), cover), F.lit(0.0)),
        "value": F.coalesce(F.try_divide(F.get(stats, F.lit(1)), cover), F.lit(0.0)),
    }
    nodes = F.array_sort(F.collect_list(F.struct(*[value.alias(name) for name, value in fields.items()])))
    trees = spark.read.parquet(f"{path}/data").groupBy(F.col("treeID").alias("tree")).agg(nodes.alias("nodes"))
    return trees.select("tree", *[F.col(f"nodes.{name}").alias(name) for name in fields if name != "id"])


def _tree_shap(tree: dict[str, np.ndarray], x: np.ndarray, phi: np.ndarray) -> None:
    """Add one tree's path-dependent SHAP values for all rows of ``x`` into ``phi``.

    The Shapley weights of a leaf are an integral over t from 0 to 1 of a product with one
    factor t * o + (1 - t) * z per feature on its path: o is 1 if the row meets the
    feature's conditions, z the share of training rows that do. Gauss-Legendre points
    give it exactly, and all leaves below a node share the factors above it.
    """
    left, right, feat, thr, cover, value = (
        tree["left"], tree["right"], tree["feature"], tree["thr"], tree["cover"], tree["value"]
    )

    def most_features(j: int, seen: frozenset) -> int:
        if left[j] < 0:
            return len(seen)
        return max(most_features(child, seen | {feat[j]}) for child in (left[j], right[j]))

    points, weights = np.polynomial.legendre.leggauss(most_features(0, frozenset()) // 2 + 1)
    t, share = (points[:, None] + 1) / 2, weights[:, None] / 2
    # A row has left the feature's conditions before this edge, leaves them here, or still meets them.
    was, now = np.array([0.0, 1.0, 1.0]), np.array([0.0, 0.0, 1.0])

    def recurse(j: int, product: np.ndarray, met: dict[int, tuple[np.ndarray, float]]) -> np.ndarray:
        if left[j] < 0:
            return product * value[j]
        f = feat[j]
        o, z = met.get(f, (np.ones(len(x), dtype=bool), 1.0))
        goes_left = x[:, f] <= thr[j]
        total = np.zeros_like(product)
        for child, goes in ((left[j], goes_left), (right[j], ~goes_left)):
            meets, part = o & goes, z * cover[child] / cover[j]
            case = o.astype("intp") + meets
            before, after = t * was + (1 - t) * z, t * now + (1 - t) * part
            below = recurse(child, product * (after / before)[:, case], met | {f: (meets, part)})
            gain = share * ((now - part) / after - (was - z) / before)
            phi[:, f] += (gain[:, case] * below).sum(0)
            total += below
        return total

    recurse(0, np.ones((len(t), len(x))), {})


def shap_values(
    model: RandomForestClassificationModel,
    test: DataFrame,
    cols: Sequence[str],
    entity: str = "Student_ID",
    rows_per_block: int = 2048,
    tree_groups: int = 8,
) -> DataFrame:
    """Per test row and feature, the class-1 probability SHAP value averaged over the trees.

    Work is split into (row block, tree group) tasks; each gets its rows and
    its trees and returns partial sums, which are added per row and feature.
    """
    cols = list(cols)
    n_trees = model.getNumTrees
    groups = max(1, min(tree_groups, n_trees))
    blocks = max(1, -(-test.count() // rows_per_block))
    base = test.select(entity, *[F.col(c).cast("double").alias(c) for c in cols]).withColumn(
        "_blk", F.pmod(F.xxhash64(entity), F.lit(blocks))
    )
    fanned = base.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_grp"))
    out_schema = f"{entity} string, feature string, phi double"

    def run(pdf: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        x = pdf[cols].to_numpy(dtype="float64")
        phi = np.zeros((len(pdf), len(cols)))
        for tree in forest.to_dict("records") if len(pdf) else []:
            _tree_shap(tree, x, phi)
        phi /= n_trees
        ids = np.repeat(pdf[entity].to_numpy(), len(cols))
        names = np.tile(np.array(cols, dtype=object), len(pdf))
        return pd.DataFrame({entity: ids, "feature": names, "phi": phi.reshape(-1)})

    trees = forest_trees(model).withColumn("_grp", (F.col("tree") % groups).cast("int"))
    trees = trees.withColumn("_blk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
    partial = fanned.groupBy("_blk", "_grp").cogroup(trees.groupBy("_blk", "_grp")).applyInPandas(run, out_schema)
    return partial.groupBy(entity, "feature").agg(F.sum("phi").alias("shap"))


def expected_value(model: RandomForestClassificationModel) -> float:
    """Mean over trees of the cover-weighted mean leaf probability of class 1."""
    node = F.explode(F.arrays_zip("left", "cover", "value")).alias("node")
    leaves = forest_trees(model).select("tree", node).where("node.left < 0").groupBy("tree")
    mean = leaves.agg((F.sum(F.col("node.cover") * F.col("node.value")) / F.sum("node.cover")).alias("mean"))
    return float(mean.agg(F.avg("mean")).first()[0])


def shap_importance(shap: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Mean absolute SHAP value per feature, ranked (ties by feature name)."""
    per = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return per.select("feature", "mean_abs_shap", F.row_number().over(w).cast("int").alias("rank"))


def effect_direction(
    df: DataFrame,
    cols: Sequence[str],
    label: str = "passed",
    low_q: float = 0.33,
    high_q: float = 0.67,
    approx_accuracy: int | None = None,
    digits: int = 4,
) -> DataFrame:
    """Pass rate of rows at or below the low quantile and at or above the high quantile of each feature.

    Exact quantiles (linear interpolation) by default; ``approx_accuracy``
    switches to the mergeable ``percentile_approx`` sketch for very many rows.
    direction is 'UP' when the high group's rate is larger, else 'DOWN'.
    """
    cols = list(cols)
    long = df.select(F.col(label).cast("double").alias("_y"), *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["_y"], cols, "feature", "value"
    )
    if approx_accuracy:
        q = F.percentile_approx("value", [low_q, high_q], approx_accuracy)
        qs = long.groupBy("feature").agg(q.alias("_q")).select(
            "feature", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")
        )
    else:
        qs = exact_quantiles(long, "feature", "value", [low_q, high_q]).select(
            "feature", F.col("q0").alias("_lo"), F.col("q1").alias("_hi")
        )
    j = long.join(F.broadcast(qs), "feature")
    per = j.groupBy("feature").agg(
        (F.avg(F.when(F.col("value") <= F.col("_lo"), F.col("_y"))) * 100.0).alias("low_pct"),
        (F.avg(F.when(F.col("value") >= F.col("_hi"), F.col("_y"))) * 100.0).alias("high_pct"),
    )
    return per.select(
        "feature",
        round_half_even(F.col("low_pct"), digits).alias("low_pct"),
        round_half_even(F.col("high_pct"), digits).alias("high_pct"),
        F.when(F.col("high_pct") > F.col("low_pct"), F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
    )
