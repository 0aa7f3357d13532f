"""Hand-worked cases for the traps of each operator, on small tables built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.config import action_columns
from cadence.functions import grade_number, pass_flag, round_half_even, truthy_flag
from cadence.functions.stats import f_sf
from cadence.operators import agreement as ag
from cadence.operators import clustering as cl
from cadence.operators import common as cm
from cadence.operators import explain as ex
from cadence.operators import features as feat
from cadence.operators import outcomes as oc
from cadence.operators import prediction as pr
from cadence.operators import prepare as pp
from cadence.operators import stability as st
from cadence.sources.tables import ACTIVITY_LOGS
from cadence.streaming import weekly as sw

D = dt.date
TS = dt.datetime.fromisoformat


def events(spark, rows):
    full = [(s, TS(t) if t else None, sess, a, "Math", sec, "Steady_Worker") for s, t, sess, a, sec in rows]
    return spark.createDataFrame(full, ACTIVITY_LOGS)


def labels_df(spark, rows):
    return spark.createDataFrame(rows, "Student_ID string, week_start date, label int")


# Week edges, a Login-only week, an unknown action and a null session.
C1 = [
    ("S1", "2025-09-01 05:59:00", "a", "Login", 0),
    ("S1", "2025-09-01 06:00:00", "a", "Content_Study", 600),
    ("S1", "2025-09-01 12:00:00", "a", "Forum_Post", 0),
    ("S1", "2025-09-07 18:00:00", "b", "Content_Study", 300),
    ("S1", "2025-09-07 22:00:00", "b", "Logout", 0),
    ("S1", "2025-09-08 00:00:00", "c", "Login", 0),
    ("S2", "2025-12-31 17:59:00", "d", "Unknown_Action", 0),
    ("S2", "2026-01-02 21:59:00", None, "Video_Watch", 90),
    (None, "2026-01-02 21:59:00", "e", "Video_Watch", 90),
    ("S3", None, "f", "Video_Watch", 90),
]


def test_weekly_features_case(spark):
    wk = feat.weekly_features(events(spark, C1))
    got = {(r["Student_ID"], r["week_start"]): r for r in wk.collect()}
    assert set(got) == {("S1", D(2025, 9, 1)), ("S1", D(2025, 9, 8)), ("S2", D(2025, 12, 29))}
    a = got[("S1", D(2025, 9, 1))]
    assert (a["act__Content_Study"], a["act__Forum_Post"]) == (2, 1)
    assert (a["time__Morning"], a["time__Afternoon"], a["time__Evening"], a["time__Night"]) == (1, 1, 1, 2)
    assert (a["n_sessions"], a["active_days"], a["total_actions"]) == (2, 2, 5)
    b = got[("S1", D(2025, 9, 8))]
    assert sum(b[c] for c in action_columns()) == 0
    assert (b["time__Night"], b["n_sessions"], b["active_days"], b["total_actions"]) == (1, 1, 1, 1)
    c = got[("S2", D(2025, 12, 29))]
    assert (c["act__Video_Watch"], c["time__Afternoon"], c["time__Evening"]) == (1, 1, 1)
    assert (c["n_sessions"], c["active_days"], c["total_actions"]) == (1, 2, 2)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_entity_volumes_never_collect_a_group(spark):
    # A shared account can hold a large share of all rows, so distinct
    # sessions and days are counted by stacked aggregates, not gathered sets.
    ev = events(spark, C1)
    streamed = sw.merge_partials(sw.batch_partials(ev))
    for df in (feat.weekly_features(ev), pr.early_volume(ev, 2), streamed):
        plan = physical_plan(df)
        assert "collect_set" not in plan and "collect_list" not in plan


def test_joint_and_action_only_shares(spark):
    wk = feat.weekly_features(events(spark, C1)).where(F.col("week_start") == D(2025, 9, 1))
    joint = feat.normalized_shape(wk).first()
    assert joint["act__Content_Study"] == pytest.approx(2 / 8)
    acts = feat.l1_normalize(wk, action_columns()).first()
    assert acts["act__Content_Study"] == pytest.approx(2 / 3)


def test_early_volume_case(spark):
    vol = pr.early_volume(events(spark, C1), n_weeks=1).where(F.col("Student_ID") == "S1").first()
    assert (vol["n_logins"], vol["total_actions"], vol["n_sessions"], vol["active_days"]) == (1, 5, 2, 2)
    assert (vol["total_seconds"], vol["avg_session_len"]) == (900, 450.0)


def test_later_events_never_change_early_volume(spark):
    base = pr.early_volume(events(spark, C1), n_weeks=1).collect()
    later = C1 + [("S1", "2025-12-01 10:00:00", "z", "Login", 50)]
    again = pr.early_volume(events(spark, later), n_weeks=1).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, again))


# A missing week and a tied mode.
C2 = [
    ("A", D(2025, 9, 1), 0), ("A", D(2025, 9, 8), 0), ("A", D(2025, 9, 22), 0),
    ("B", D(2025, 9, 1), 0), ("B", D(2025, 9, 8), 1), ("B", D(2025, 9, 22), 1),
    ("C", D(2025, 9, 1), 1), ("C", D(2025, 9, 8), 1), ("C", D(2025, 9, 22), 1),
    ("D", D(2025, 9, 1), 1), ("D", D(2025, 9, 8), 0),
]


def test_dominant_label_ties_go_to_earliest(spark):
    dom = {r["Student_ID"]: r["dominant_label"] for r in oc.dominant_label(labels_df(spark, C2)).collect()}
    assert dom == {"A": 0, "B": 1, "C": 1, "D": 1}


def test_weekly_stability_case(spark):
    rows = sorted(map(tuple, st.weekly_stability(labels_df(spark, C2)).collect()))
    assert rows == [
        (D(2025, 9, 1), 7, 4, -0.5, 50.0),
        (D(2025, 9, 8), 14, 3, 1.0, 100.0),
    ]


def test_transition_matrix_ignores_longer_gaps(spark):
    tm = st.transition_matrix(labels_df(spark, C2)).collect()
    assert sorted((r["from_label"], r["to_label"], r["pct"]) for r in tm) == [
        (0, 0, 50.0), (0, 1, 50.0), (1, 0, 50.0), (1, 1, 50.0)
    ]


def test_anova_drops_single_member_groups(spark):
    rows = [("a", v) for v in (1.0, 2.0, 3.0)] + [("b", v) for v in (4.0, 5.0, 6.0)] + [("c", 100.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = oc.anova(df, "g", "v").first()
    assert (r["f"], r["df1"], r["df2"]) == (13.5, 1, 4)
    assert r["p"] == pytest.approx(0.021312, abs=1e-6)
    assert r["eta2"] == pytest.approx(0.771429, abs=1e-6)
    assert r["significant"] is True


def test_f_distribution_tail():
    assert f_sf(13.5, 1, 4) == pytest.approx(0.0213116, abs=1e-6)
    assert f_sf(0.0, 3, 10) == 1.0


def test_metrics_with_a_tied_score(spark):
    df = spark.createDataFrame(
        [(0, 0.1, 0), (0, 0.5, 0), (1, 0.5, 0), (1, 0.9, 1)], "passed int, score double, prediction int"
    )
    m = pr.classification_metrics(df).first()
    assert (m["accuracy"], m["f1"]) == (0.75, 0.666667)
    assert pr.roc_auc(df).first()["auc"] == 0.875


def test_auc_ignores_increasing_transforms_and_bucket_count(spark):
    rows = [(i % 2, float((i * 37) % 11)) for i in range(60)]
    df = spark.createDataFrame(rows, "passed int, score double")
    a = pr.roc_auc(df, buckets=1).first()["auc"]
    b = pr.roc_auc(df.withColumn("score", F.exp("score")), buckets=8).first()["auc"]
    assert a == b


def test_scaling_and_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = sorted(map(tuple, feat.standardize(df, ["x", "c"]).collect()))
    assert out == [(-1.0, 0.0), (1.0, 0.0)]


def test_inertia_and_euclidean_silhouette(spark):
    df = spark.createDataFrame(
        [("p0", D(2025, 9, 1), 0, 0.0), ("p1", D(2025, 9, 1), 0, 1.0), ("p2", D(2025, 9, 1), 1, 4.0), ("p3", D(2025, 9, 1), 1, 5.0)],
        "Student_ID string, week_start date, label int, x double",
    )
    assert cl.inertia(df, ["x"], "label").first()["inertia"] == pytest.approx(1.0)
    assert cl.silhouette(df, ["x"], "label").first()["score"] == pytest.approx(0.746032, abs=1e-6)


def test_exact_quantiles_match_linear_interpolation(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    q = df.agg(F.percentile("v", F.array(F.lit(0.33), F.lit(0.67))).alias("q")).first()["q"]
    assert q[0] == pytest.approx(1.99) and q[1] == pytest.approx(3.07)


@pytest.mark.parametrize("buckets", [2, 4, 128])
def test_distributed_quantiles_equal_spark_percentile(spark, buckets):
    import random

    rnd = random.Random(7)
    rows = [("a", float(rnd.randint(0, 30))) for _ in range(211)]  # many ties
    rows += [("b", rnd.random()) for _ in range(97)] + [("b", None)] * 5
    rows += [("c", 4.0)] + [("d", None)] + [("e", 1.0), ("e", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.33, 0.5, 0.67, 1.0]
    got = {r["k"]: [r[f"q{i}"] for i in range(len(probs))] for r in
           cm.exact_quantiles(df, "k", "v", probs, buckets=buckets).collect()}
    want = {r["k"]: r["q"] for r in
            df.groupBy("k").agg(F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q")).collect()}
    assert set(got) == set(want)
    for k in want:
        if want[k] is None:
            assert got[k] == [None] * len(probs)
        else:
            assert got[k] == want[k]


def test_kmeans_tolerance_follows_the_data_scale(spark):
    # Population variances 1 and 4 (mean 2.5): the summed squared centre
    # movement bound is 1e-4 * 2.5, split over k = 4 centres.
    pts = [(0.0, 0.0), (2.0, 4.0), (0.0, 0.0), (2.0, 4.0)]
    vec = cl.assemble(spark.createDataFrame(pts, "a double, b double"), ["a", "b"])
    assert cl.centre_tolerance(vec, 4, 1e-4) == pytest.approx(math.sqrt(1e-4 * 2.5 / 4))
    assert cl.centre_tolerance(vec.limit(1), 4, 1e-4) == 0.0


def test_golden_contingency_agreement(spark):
    # Published cluster-by-archetype counts (5 archetypes, 4 clusters).
    counts = {
        0: [496, 293, 996, 28306, 51609],
        1: [42470, 173, 988, 43, 651],
        2: [50, 15771, 21235, 165, 184],
        3: [1948, 638, 1919, 9972, 8909],
    }
    names = ["Balanced_Engager", "Disengaged_Ghost", "Minimal_Browser", "Night_Crammer", "Steady_Worker"]
    rows = [(c, names[i], n) for c, ns in counts.items() for i, n in enumerate(ns)]
    cells = spark.createDataFrame(rows, "label int, archetype string, n long")
    expanded = cells.select("label", "archetype", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_"))
    assert round(ag.adjusted_rand_index(expanded, "label", "archetype").first()["ari"], 6) == 0.53246
    assert round(ag.normalized_mutual_info(expanded, "label", "archetype").first()["nmi"], 6) == 0.592887
    pur = {r["label"]: r["purity_pct"] for r in ag.purity(expanded, "label", "archetype").collect()}
    assert pur == {0: 63.2, 1: 95.8, 2: 56.8, 3: 42.6}


def test_agreement_ignores_relabelling(spark):
    rows = [(i % 3, (i * 7) % 4) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b int")
    swapped = df.withColumn("a", (F.col("a") + 1) % 3).withColumn("b", F.col("b") * 10)
    for fn, key in ((ag.adjusted_rand_index, "ari"), (ag.normalized_mutual_info, "nmi")):
        x = fn(df, "a", "b").first()[key]
        y = fn(swapped, "b", "a").first()[key]
        assert x == pytest.approx(y)


def test_text_cleaning(spark):
    # Made-up grade and result spellings covering the messy forms the tables promise.
    rows = [("K",), (" kindergarten ",), ("Grade 7",), ("7th",), ("Gr.3",), ("",), ("unknown",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "g string").select(grade_number(F.col("g"))).collect()]
    assert got == [0, 0, 7, 7, 3, None, None, None]
    flags = [(" Pass\t",), ("PASS",), ("F",), (None,)]
    got = [r[0] for r in spark.createDataFrame(flags, "p string").select(pass_flag(F.col("p"))).collect()]
    assert got == [1, 1, 0, 0]
    risk = [("At-Risk",), (" yes ",), ("None",), (None,)]
    got = [r[0] for r in spark.createDataFrame(risk, "r string").select(truthy_flag(F.col("r"))).collect()]
    assert got == [True, True, False, False]


def test_numpy_style_rounding(spark):
    got = spark.range(1).select(round_half_even(F.lit(1.015), 2).alias("a"), round_half_even(F.lit(-0.0001), 2).alias("b")).first()
    assert got["a"] == 1.01 and math.copysign(1, got["b"]) == 1.0


def test_marker_sessions_case(spark):
    rows = [
        ("S1", "2025-09-01 07:00:00", "x", "Content_Study", 0),
        ("S1", "2025-09-01 08:00:00", "x", "Login", 0),
        ("S1", "2025-09-01 08:00:00", "x", "Content_Study", 0),
        ("S1", "2025-09-01 08:30:00", "x", "Logout", 0),
        ("S1", "2025-09-01 08:30:00", "x", "Logout", 0),
        ("S1", "2025-09-02 09:00:00", "y", "Login", 0),
        ("S1", "2025-09-02 09:05:00", "y", "Video_Watch", 0),
    ]
    got = sorted(map(tuple, pp.marker_sessions(events(spark, rows)).collect()))
    assert [(r[1], r[4], r[5]) for r in got] == [(0, 1, False), (1, 3, True), (2, 2, False)]


def test_marker_sessions_drop_exact_copies_only(spark):
    rows = [
        ("S1", "2025-09-01 08:00:00", "x", "Login", 0),
        ("S1", "2025-09-01 08:00:00", "x", "Login", 0),
        ("S1", "2025-09-01 08:10:00", None, "Video_Watch", 30),
        ("S1", "2025-09-01 08:10:00", None, "Video_Watch", 30),
        ("S1", "2025-09-01 08:10:00", None, "Video_Watch", 45),
        ("S1", "2025-09-03 10:00:00", "y", "Content_Study", 0),
        ("S1", "2025-09-04 10:00:00", "z", "Login", 0),
        ("S2", "2025-09-01 08:00:00", "x", "Login", 0),
    ]
    got = sorted(map(tuple, pp.marker_sessions(events(spark, rows)).collect()))
    # The doubled Login opens one session; the 30-second copy counts once, the
    # 45-second row is a different event; a Login-free day keeps its session open.
    assert [(r[0], r[1], r[4]) for r in got] == [("S1", 1, 4), ("S1", 2, 1), ("S2", 1, 1)]


def test_split_is_exact_and_stratified(spark):
    rows = [(f"S{i:03d}", 1 if i % 4 else 0) for i in range(101)]
    df = spark.createDataFrame(rows, "Student_ID string, passed int")
    out = pr.stratified_split(df, "passed", 0.25, 42)
    test = out.where("is_test").groupBy("passed").count().collect()
    sizes = {r["passed"]: r["count"] for r in test}
    assert sum(sizes.values()) == math.ceil(0.25 * 101)
    assert abs(sizes[0] - 26 * 26 / 101) < 1 and abs(sizes[1] - 75 * 26 / 101) < 1
    again = pr.stratified_split(df.repartition(7), "passed", 0.25, 42)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_planted_patterns_are_recovered(spark):
    # Four made-up groups of weeks, each dominated by one coordinate.
    pts = spark.range(400).select(
        F.format_string("E%04d", "id").alias("Student_ID"),
        F.lit(D(2025, 9, 1)).alias("week_start"),
        (F.col("id") % 4).cast("int").alias("truth"),
        *[(F.when(F.col("id") % 4 == j, F.lit(5.0)).otherwise(F.lit(0.0)) + F.rand(j) * 0.5).alias(f"x{j}") for j in range(4)],
    )
    cols = [f"x{j}" for j in range(4)]
    labels, _ = cl.kmeans_labels(pts, cols, k=4, n_init=3, out="label")
    j = labels.join(pts.select("Student_ID", "truth"), "Student_ID")
    assert ag.adjusted_rand_index(j, "label", "truth").first()["ari"] > 0.9


def test_shap_values_add_up_to_the_prediction(spark):
    rows = [(f"S{i:03d}", float(i % 7), float((i * 3) % 5), float(i % 2), i % 2 if i % 7 else 1) for i in range(120)]
    df = spark.createDataFrame(rows, "Student_ID string, a double, b double, c double, passed int").withColumn(
        "weight", F.lit(1.0)
    )
    cols = ["a", "b", "c"]
    model = pr.fit_forest(df, cols, trees=5, max_depth=6)
    shap = ex.shap_values(model, df, cols, rows_per_block=50, tree_groups=2)
    total = shap.groupBy("Student_ID").agg(F.sum("shap").alias("s"))
    prob = pr.score(model, df, cols, ["Student_ID"])
    base = ex.expected_value(model)
    for r in total.join(prob, "Student_ID").collect():
        assert r["s"] + base == pytest.approx(r["score"], abs=1e-9)


def test_weekly_counts_are_not_held_per_session(spark):
    rows = [("S1", "2025-09-01 07:00:00", "x", "Login", 0), ("S1", "2025-09-02 07:00:00", None, "Login", 0), ("S2", "2025-09-01 07:00:00", None, "Login", 0)]
    weekly = feat.weekly_features(events(spark, rows))
    assert {r.Student_ID: (r.n_sessions, r.active_days, r.total_actions) for r in weekly.collect()} == {"S1": (1, 2, 2), "S2": (0, 1, 1)}
    aggregates = [line for line in physical_plan(weekly).split("\n") if "Aggregate(keys=" in line]
    per_session = [line for line in aggregates if "Session_ID" in line.split("functions=")[0]]
    assert per_session and all("functions=[]" in line for line in per_session)


def test_streamed_counts_are_not_held_per_session(spark):
    merged = sw.merge_partials(sw.batch_partials(events(spark, C1)))
    aggregates = [line for line in physical_plan(merged).splitlines() if "HashAggregate(keys=" in line]
    per_session = [line for line in aggregates if "_session" in line.split("functions=")[0]]
    assert per_session and all("functions=[]" in line for line in per_session)


def test_weekly_counts_find_their_sessions_without_a_sort(spark):
    plan = physical_plan(feat.weekly_features(events(spark, C1)))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
