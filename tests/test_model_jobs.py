"""Jobs with a fitted model on a made-up school whose passing students study and the others only look around."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import explain as explain_operators
from cadence.operators import features as feat
from cadence.operators import prediction as pr
from cadence.plans import explain, patterns, prediction
from cadence.plans.weekly import weekly_table
from cadence.sources.tables import ACADEMIC_OUTCOMES, ACTIVITY_LOGS

STUDENTS = 160


def write_year(spark, folder, year, prefix, seed):
    rng = random.Random(seed)
    events, results = [], []
    for n in range(STUDENTS):
        student, passes = f"STU_{n:04d}", n % 3 != 0
        start = dt.datetime(year, 9, 1) + dt.timedelta(days=7 * rng.randrange(3))
        for week in range(10):
            for _ in range(rng.randrange(6, 10) if passes else rng.randrange(1, 6)):
                at = start + dt.timedelta(weeks=week, days=rng.randrange(5), hours=rng.randrange(7, 22))
                action = "Content_Study" if passes and rng.random() < 0.8 else "Dashboard_View"
                session = f"S{rng.randrange(9)}"
                events.append((student, at, session, "Login", "Math", 0, "Steady"))
                events.append((student, at, session, action, "Math", rng.randrange(60), "Steady"))
        result = {"Student_ID": student, "Subject": "Math", "Final_Grade": 80, "Pass_Fail": " Pass" if passes else "Fail"}
        results.append(tuple(result.get(f.name, 75) for f in ACADEMIC_OUTCOMES))
    spark.createDataFrame(events, ACTIVITY_LOGS).write.parquet(f"{folder}/{prefix}activity_logs.parquet")
    spark.createDataFrame(results, ACADEMIC_OUTCOMES).write.parquet(f"{folder}/{prefix}academic_outcomes.parquet")


@pytest.fixture(scope="module")
def school(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("school"))
    write_year(spark, folder, 2025, "", 1)
    write_year(spark, folder, 2024, "prior_", 2)
    return folder


@pytest.fixture(scope="module")
def weekly(spark, school):
    return weekly_table(spark, school).cache()


def by_feature(df):
    return {r.feature: r for r in df.collect()}


def test_early_warning_learns_from_last_year_only(spark, school, tmp_path):
    model = prediction.fit_early_warning(spark, school, str(tmp_path / "model"), trees=20)
    report = str(tmp_path / "report")
    scores = prediction.early_warning_scores(spark, school, model_path=model, report_path=report)
    got = {r.Student_ID: (r.pass_score, r.prediction) for r in scores.collect()}
    assert len(got) == STUDENTS and all(0 <= s <= 1 and p == (s >= 0.5) for s, p in got.values())
    assert spark.read.parquet(report).first().auc > 0.9

    # This year's results turned round and all events after the fourth week dropped: no score changes.
    other = str(tmp_path / "other")
    first = F.min(F.date_trunc("week", "Timestamp")).over(pr.Window.partitionBy("Student_ID"))
    log = spark.read.parquet(f"{school}/activity_logs.parquet").withColumn("first", first)
    log.where(F.datediff("Timestamp", "first") < 28).drop("first").write.parquet(f"{other}/activity_logs.parquet")
    results = spark.read.parquet(f"{school}/academic_outcomes.parquet")
    turned = F.when(F.col("Pass_Fail") == "Fail", "Pass").otherwise("Fail")
    results.withColumn("Pass_Fail", turned).write.parquet(f"{other}/academic_outcomes.parquet")
    again = prediction.early_warning_scores(spark, other, model_path=model)
    assert {r.Student_ID: (r.pass_score, r.prediction) for r in again.collect()} == got


def test_importances_name_all_features_and_find_the_planted_one(spark, school, weekly):
    gini = by_feature(explain.gini_importance(spark, school, trees=30, weekly=weekly))
    assert len(gini) == 23 and sum(r.gini for r in gini.values()) == pytest.approx(1)
    assert gini["act__Forum_Post"].gini == 0  # never happens, so it is constant
    top = {"act__Content_Study", "act__Dashboard_View", "total_actions", "n_sessions", "active_days"}
    assert max(gini, key=lambda f: gini[f].gini) in top

    shap = by_feature(explain.shap_importance(spark, school, trees=10, weekly=weekly))
    assert len(shap) == 23 and shap["act__Forum_Post"].mean_abs_shap == 0
    assert sorted(r.rank for r in shap.values()) == list(range(1, 24))
    assert next(f for f, r in shap.items() if r.rank == 1) in top

    direction = by_feature(explain.effect_direction(spark, school, weekly=weekly))
    assert len(direction) == 23 and direction["act__Content_Study"].direction == "UP"
    assert direction["act__Dashboard_View"].direction == "DOWN"
    assert len(by_feature(explain.effect_direction_approx(spark, school, weekly=weekly))) == 22


def test_permutation_importance_of_one_telling_feature(spark, school, weekly):
    cols = ("act__Content_Study", "act__Forum_Post")
    got = by_feature(explain.permutation_importance(spark, school, trees=10, repeats=5, cols=cols, weekly=weekly))
    assert got["act__Forum_Post"].permutation == 0 == got["act__Forum_Post"].std
    assert 0.2 < got["act__Content_Study"].permutation <= 1

    out = by_feature(explain.behaviour_importance(spark, school, trees=10, repeats=2, weekly=weekly))
    assert len(out) == 23 and sum(r.gini for r in out.values()) == pytest.approx(1)


def test_held_out_scores_are_good(spark, school, weekly):
    whole = explain.whole_year_prediction(spark, school, trees=20, weekly=weekly).first()
    assert whole.n_students == STUDENTS and whole.auc > 0.95
    scores = prediction.forest_scores(spark, school, trees=20)
    assert scores.count() == STUDENTS // 4 and pr.roc_auc(scores).first().auc > 0.9
    early = prediction.cluster_on_early_window(spark, school, weeks=(4,), trees=10, k=2).collect()
    assert {r.model for r in early} == {"volume", "volume+early_cluster"} and all(r.auc > 0.85 for r in early)


def test_a_forest_stops_growing_at_its_leaf_share(spark):
    rows = spark.range(4000).select(F.rand(1).alias("x"), F.rand(2).alias("y"), (F.rand(3) > 0.5).cast("int").alias("passed"), F.lit(1.0).alias("weight"))
    small = pr.fit_forest(rows, ["x", "y"], trees=2, leaf_share=1 / 50)
    assert all(tree.numNodes <= 100 for tree in small.trees)


def test_a_forest_depends_on_its_rows_alone(spark):
    rows = spark.range(600).select(
        *[(F.xxhash64("id", F.lit(i)) % 100).cast("double").alias(c) for i, c in enumerate("xy")],
        (F.col("id") % 2).cast("int").alias("passed"),
        F.lit(1.0).alias("weight"),
    )
    few, many = (pr.fit_forest(rows.repartition(n), ["x", "y"], trees=3, max_depth=5).toDebugString for n in (2, 30))
    assert few.split("\n", 1)[1] == many.split("\n", 1)[1]


def test_patterns_in_two_dimensions_stay_apart(spark, school, weekly):
    labels = patterns.week_patterns(spark, school, k=2, n_init=2, weekly=weekly)
    points = patterns.project_2d(spark, school, labels)
    assert points.count() == weekly.count() and points.where("x is null or y is null").count() == 0
    assert patterns.silhouette_score_full(spark, school, labels, weekly).first().score > 0.2


def test_early_windows_share_one_reading_of_the_log(spark, school, monkeypatch):
    volumes, shapes = [], []
    monkeypatch.setattr(pr, "session_volume", lambda *args, f=pr.session_volume: volumes.append(1) or f(*args))
    monkeypatch.setattr(feat, "weekly_counts", lambda *args, f=feat.weekly_counts, **more: shapes.append(1) or f(*args, **more))
    got = prediction.cluster_on_early_window(spark, school, weeks=(3, 4), trees=3, k=2)
    assert sorted({r.weeks for r in got.collect()}) == [3, 4]
    assert len(volumes) == 1 == len(shapes)


def test_shap_visits_each_node_once(monkeypatch):
    # A full tree of depth 10 over ten features: visiting nodes is cheap, unwinding every path is not.
    depth, inner = 10, 2**10 - 1
    n = 2 * inner + 1
    node = np.arange(n)
    level = np.floor(np.log2(node + 1)).astype(int)
    tree = {
        "left": np.where(node < inner, 2 * node + 1, -1), "right": np.where(node < inner, 2 * node + 2, -1), "feature": level,
        "thr": np.full(n, 0.5), "cover": 2.0 ** (depth - level), "value": node % 2 * 1.0,
    }
    takes = []
    monkeypatch.setattr(explain_operators.np, "zeros_like", lambda x, f=np.zeros_like: takes.append(1) or f(x))
    x = np.random.default_rng(1).integers(0, 2, (50, depth)).astype(float)
    phi = np.zeros(x.shape)
    explain_operators._tree_shap(tree, x, phi)
    at = np.zeros(len(x), dtype=int)
    for i in range(depth):
        at = 2 * at + 1 + (x[:, i] > 0.5)
    assert np.allclose(phi.sum(1) + 0.5, tree["value"][at]) and len(takes) == inner


def test_forest_is_grown_in_groups_from_rows_in_one_place(spark):
    rows = spark.range(400).selectExpr("cast(id % 20 as double) x", "cast(id % 7 as double) y", "1.0 weight")
    rows = rows.selectExpr("*", "cast(x + y > 12 as int) passed").repartition(9)
    partitions = []
    fit = pr.RandomForestClassifier.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pr.RandomForestClassifier, "fit", lambda rf, data: partitions.append(data.rdd.getNumPartitions()) or fit(rf, data))
        model = pr.fit_forest(rows, ["x", "y"], trees=14)
    assert partitions == [1] * pr.FIT_GROUPS  # statistics of the nodes are sent once, not once per partition
    assert model.getNumTrees == len(model.trees) == 14
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in model.trees}) > 1
    scored = pr.score(model, rows, ["x", "y"], ["passed"])
    assert scored.where("passed = prediction").count() > 380


def test_every_row_is_learned_from_in_parts_of_bounded_size(spark):
    rows = spark.range(400).selectExpr("string(id) Student_ID", "double(id) x", "double(id % 7) y", "int(id % 2) passed", "1.0 weight")
    learned = []
    fit = pr.RandomForestClassifier.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pr.RandomForestClassifier, "fit", lambda rf, data: learned.append([r.features[0] for r in data.collect()]) or fit(rf, data))
        model = pr.fit_forest(rows, ["x", "y"], trees=12, max_rows=100)
    assert model.getNumTrees == 12 and max(map(len, learned)) < 150
    assert {x for part in learned for x in part} == set(range(400))


def test_shuffled_values_are_followed_only_where_a_tree_asks_for_them(spark, monkeypatch):
    rows = spark.range(300).select(*[(F.xxhash64("id", F.lit(i)) % 50).cast("double").alias(f"x{i}") for i in range(6)])
    rows = rows.withColumn("passed", (F.col("x0") + F.col("x1") > F.col("x2")).cast("int")).withColumn("weight", F.lit(1.0)).cache()
    cols = [f"x{i}" for i in range(6)]
    model = pr.fit_forest(rows, cols, trees=5, max_depth=3)
    x = np.array(rows.select(*cols).collect())
    given = np.random.default_rng(1).permuted(np.repeat(x[:, :, None], 2, axis=2), axis=0)
    followed = []
    monkeypatch.setattr(explain_operators, "_descend", lambda tree, at, value, f=explain_operators._descend: followed.append(len(at)) or f(tree, at, value))
    forest = explain_operators.forest_trees(model).orderBy("tree").toArrow().to_pandas().to_dict("records")
    before, after = explain_operators._predictions(forest, x, given)
    assert sum(followed) <= 5 * len(x) * (1 + 3 * 2)  # a path of three steps meets three features at most

    def expected(values):
        scored = pr.score(model, spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(values)], ["id", *cols]), cols, ["id"])
        return [int(r.score > 0.5) for r in scored.orderBy("id").collect()]

    assert before.tolist() == expected(x)
    for feature, repeat in ((0, 0), (2, 1), (5, 0)):
        swapped = x.copy()
        swapped[:, feature] = given[:, feature, repeat]
        assert after[:, feature, repeat].tolist() == expected(swapped)
