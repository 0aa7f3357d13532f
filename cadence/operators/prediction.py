"""Early-warning prediction: early-window features, exact split, weights, forest, metrics.

Per-entity work starts from the entity-week aggregate (one shuffle on
entity and week with map-side partial counts), so an entity that logged a
large share of all events never lands in a single task. Ranks inside very
large groups (the split) use hash-prefix buckets with offsets; the exact
AUC sums over distinct scores bucketed by range.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.config import LOGIN_ACTION, DEFAULT_ROLES, LogRoles
from cadence.functions import round_half_even
from cadence.operators.clustering import assemble
from cadence.operators.common import bucketed_rank, md5_key, with_totals
from cadence.operators.features import clean_events, session_grain
from cadence.operators.outcomes import dominant_label
from cadence.sources.storage import scratch_path, stage

WEEK = "week_start"
# Trees grow with the rows they are fitted on, and the driver holds them all.
MAX_FIT_ROWS = 200_000
# Leaves hold at least this share of the rows, so a tree stops growing with its input.
LEAF_SHARE = 1 / 2000
# Trees are fitted in this many groups side by side; a fixed number, so that the trees do not depend on the cluster.
FIT_GROUPS = 12
VOLUME_FEATURES = ("n_logins", "total_actions", "n_sessions", "active_days", "total_seconds", "avg_session_len")


def relative_week(keys: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Calendar weeks since the entity's own first active week (0 for the first; idle weeks count)."""
    w = Window.partitionBy(entity)
    first = F.min(WEEK).over(w)
    return keys.select(entity, WEEK, (F.datediff(F.col(WEEK), first) / 7).cast("int").alias("week_idx"))


def session_volume(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Events, logins, seconds and days per (entity, week, session), written once: all early windows start from it."""
    logins = F.count_if(F.col(roles.action) == F.lit(LOGIN_ACTION)).alias("_logins")
    seconds = F.sum(F.coalesce(F.col(roles.duration), F.lit(0))).alias("_seconds")
    return stage(session_grain(clean_events(events, roles), roles, [logins, seconds]), "session-volume")


def early_volume(events: DataFrame, n_weeks: int = 4, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Activity volume of each entity over its first ``n_weeks`` calendar weeks of activity."""
    return early_session_volume(session_volume(events, roles), n_weeks, roles)


def early_session_volume(per_session: DataFrame, n_weeks: int = 4, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """``early_volume`` from the rows of ``session_volume``.

    Week 0 starts on the Monday of the entity's first event. Events are
    reduced to one row per (entity, week, session) and then per entity-week,
    both with map-side partial aggregation, so an entity holding a large
    share of the log is never gathered in one task. The early window is
    chosen on the entity-week table (at most one row per calendar week), and
    distinct sessions are counted from the session-grain rows of the kept
    weeks with a distinct aggregate (a session id can recur across weeks).
    Distinct days add up across weeks.
    """
    per_week = per_session.groupBy(roles.entity, WEEK).agg(
        F.sum("_logins").alias("_logins"),
        F.sum("_n").alias("_events"),
        F.bit_count(F.bit_or("_days")).alias("_days"),
        F.sum("_seconds").alias("_seconds"),
    )
    first = F.min(WEEK).over(Window.partitionBy(roles.entity))
    kept = per_week.withColumn("_first", first).where(F.datediff(F.col(WEEK), F.col("_first")) < 7 * n_weeks)
    agg = kept.groupBy(roles.entity).agg(
        F.sum("_logins").cast("bigint").alias("n_logins"),
        F.sum("_events").cast("bigint").alias("total_actions"),
        F.sum("_days").cast("bigint").alias("active_days"),
        F.sum("_seconds").cast("bigint").alias("total_seconds"),
    )
    sessions = (
        per_session.where(F.col("_session").isNotNull())
        .join(kept.select(roles.entity, WEEK), [roles.entity, WEEK])
        .groupBy(roles.entity)
        .agg(F.count_distinct("_session").alias("n_sessions"))
    )
    out = agg.join(sessions, roles.entity, "left").withColumn(
        "n_sessions", F.coalesce(F.col("n_sessions"), F.lit(0)).cast("bigint")
    )
    den = F.when(F.col("n_sessions") == 0, F.lit(1)).otherwise(F.col("n_sessions")).cast("double")
    return out.select(
        roles.entity,
        "n_logins",
        "total_actions",
        "n_sessions",
        "active_days",
        "total_seconds",
        (F.col("total_seconds").cast("double") / den).alias("avg_session_len"),
    )


def early_dominant_label(labels: DataFrame, n_weeks: int = 4, entity: str = "Student_ID", label: str = "label") -> DataFrame:
    """Most frequent label within each entity's first ``n_weeks`` weeks of activity."""
    w = Window.partitionBy(entity)
    first = F.min(WEEK).over(w)
    kept = labels.withColumn("_first", first).where(F.datediff(F.col(WEEK), F.col("_first")) < 7 * n_weeks)
    return dominant_label(kept, entity, label).select(entity, "dominant_label")


def one_hot(df: DataFrame, col: str, values: Sequence[int], prefix: str = "ind_") -> DataFrame:
    """One 0/1 column per value (all present even if never observed); the source column is dropped."""
    return df.select(
        *[c for c in df.columns if c != col],
        *[(F.col(col) == F.lit(v)).cast("int").alias(f"{prefix}{v}") for v in values],
    )


def training_table(features: DataFrame, labels: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Inner join of per-entity features and the label, dropping rows with any null."""
    return features.join(labels, entity).dropna()


def stratified_split(
    df: DataFrame,
    label: str = "passed",
    test_fraction: float = 0.25,
    seed: int = 42,
    entity: str = "Student_ID",
) -> DataFrame:
    """Exact stratified train/test split, reproducible by seed.

    The test set has ceil(test_fraction * n) rows; each class gets the floor
    of its proportional share and leftovers go by largest remainder (ties:
    smaller class). Within a class the test rows are those first by
    md5('<seed>:' + entity). Class counts (one row per class) are the only
    thing brought to the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    test_n = math.ceil(test_fraction * n)
    quota = {}
    rema = []
    for c, nc in counts.items():
        exact = nc * test_n / n if n else 0.0
        quota[c] = math.floor(exact)
        rema.append((-(exact - quota[c]), c))
    for _, c in sorted(rema)[: test_n - sum(quota.values())]:
        quota[c] += 1
    hashed = df.withColumn("_h", md5_key(seed, F.col(entity)))
    ranked = bucketed_rank(hashed, [label], "_h", tie=[entity], out="_rank")
    qmap = F.create_map(*[x for c, q in sorted(quota.items()) for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn("is_test", F.col("_rank") <= F.coalesce(F.element_at(qmap, F.col(label)), F.lit(0))).drop(
        "_h", "_rank"
    )


def balanced_weights(train: DataFrame, label: str = "passed") -> DataFrame:
    """weight = n / (classes * n_class) over the training rows."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = per.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = with_totals(per, tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return train.join(F.broadcast(w), label)


def fit_sample(train: DataFrame, max_rows: int = MAX_FIT_ROWS, seed: int = 42, entity: str = "Student_ID") -> DataFrame:
    """About ``max_rows`` of the training rows, drawn by a seeded hash of the entity; all if there are no more."""
    share = min(1.0, max_rows / max(1, train.count()))
    drawn = F.pmod(F.xxhash64(F.lit(seed), F.col(entity)), F.lit(1_000_000))
    return train.where(drawn < math.ceil(share * 1_000_000))


def fit_forest(
    train: DataFrame,
    cols: Sequence[str],
    label: str = "passed",
    weight: str = "weight",
    trees: int = 300,
    seed: int = 42,
    max_depth: int = 30,
    max_bins: int = 256,
    max_memory_mb: int = 256,
    leaf_share: float = LEAF_SHARE,
    entity: str = "Student_ID",
    max_rows: int = MAX_FIT_ROWS,
) -> RandomForestClassificationModel:
    """Class-weighted random forest: deep trees, sqrt(p) features tried per split.

    A leaf holds at least ``leaf_share`` of a tree's rows: one row in tables of up to
    a few thousand, more in larger ones. A tree therefore has at most
    ``2 / leaf_share`` nodes, however many rows it is fitted on.

    Every partition sends statistics of all growing nodes, and for deep trees these
    outweigh the rows by far. So the rows of a tree lie in one partition, and the
    cluster's cores are used by groups of trees that grow side by side and are
    joined at the end. Rows far beyond ``max_rows`` are dealt by ``entity`` into
    parts of about that size; the groups take turns, so that every row is learned from.
    """
    # MLlib draws each tree's rows by partition and position, so both depend on the rows alone.
    rows, groups = train.count(), min(FIT_GROUPS, trees)
    parts = min(groups, max(1, round(rows / max_rows)))
    part = F.pmod(F.xxhash64(F.lit(seed), F.col(entity)), F.lit(parts)) if parts > 1 else F.lit(0)
    placed = train.withColumn("_part", part).repartition(parts, "_part").sortWithinPartitions("_part", *cols, label)
    data = assemble(placed, cols).select("features", F.col(label).cast("double").alias(label), weight, "_part")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    path = scratch_path(train.sparkSession, "forest-groups")

    def grow(group: int) -> None:
        rf = RandomForestClassifier(
            featuresCol="features",
            labelCol=label,
            weightCol=weight,
            numTrees=len(range(group, trees, groups)),
            maxDepth=max_depth,
            maxBins=max_bins,
            featureSubsetStrategy="sqrt",
            minInstancesPerNode=max(1, int(rows / parts * leaf_share)),
            seed=seed + group,
            maxMemoryInMB=max_memory_mb,
        )
        rf.fit(data.where(F.col("_part") == group % parts).coalesce(1)).write().save(f"{path}/group={group}")

    try:
        data.count()  # the groups then share the stored rows
        with ThreadPoolExecutor(groups) as pool:
            list(pool.map(grow, range(groups)))
    finally:
        data.unpersist()
    return join_forests(train.sparkSession, path, groups, trees)


def join_forests(spark: SparkSession, path: str, groups: int, trees: int) -> RandomForestClassificationModel:
    """One forest of all ``trees`` in the forests saved as ``group=0``, ``group=1``, ... at ``path``.

    They are read as tables, and tree i of group g becomes tree ``i * groups + g``.
    """
    saved, joined = spark.read.option("basePath", path), f"{path}/joined"
    about = json.loads(spark.read.text(f"{path}/group=0/metadata").first()[0])
    about["numTrees"] = about["paramMap"]["numTrees"] = trees
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{joined}/metadata")
    for part, tree in (("treesMetadata", "_1"), ("data", "treeID")):
        rows = saved.parquet(f"{path}/group=*/{part}").withColumn(tree, F.col(tree) * groups + F.col("group"))
        rows.drop("group").write.parquet(f"{joined}/{part}")
    return RandomForestClassificationModel.load(joined)


def score(model: RandomForestClassificationModel, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Probability of class 1 as ``score`` and ``prediction = score >= 0.5``."""
    out = model.transform(assemble(df, cols))
    s = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))  # no class 1 if nobody passed
    return out.select(*keep, s.alias("score"), (s >= F.lit(0.5)).cast("int").alias("prediction"))


def classification_metrics(scored: DataFrame, label: str = "passed", pred: str = "prediction", digits: int | None = 6) -> DataFrame:
    """Accuracy and the F1 of class 1 (0 when undefined)."""
    y, p = F.col(label), F.col(pred)
    m = scored.agg(
        F.avg((y == p).cast("double")).alias("accuracy"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    den = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    f1 = F.when(den == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / den)
    r = (lambda c: round_half_even(c, digits)) if digits is not None else (lambda c: c)
    return m.select(r(F.col("accuracy")).alias("accuracy"), r(f1).alias("f1"))


def roc_auc(scored: DataFrame, label: str = "passed", score_col: str = "score", buckets: int = 64, digits: int | None = 6) -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half; null if a class is empty.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s)/2) / (P * N).
    The running count of negatives is exact and distributed: distinct scores
    are split into ``buckets`` ranges (by approximate quantile cut points,
    which only decide the split, not the result), each range is summed on
    its own, and the totals of the earlier ranges are added as offsets.
    """
    per = scored.groupBy(F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    cuts = per.approxQuantile("s", [i / buckets for i in range(1, buckets)], 0.001) if buckets > 1 else []
    cuts = sorted(set(c for c in cuts if c is not None))
    if cuts:
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        b = F.size(F.filter(arr, lambda c: c < F.col("s")))
    else:
        b = F.lit(0)
    per = per.withColumn("_b", b)
    sizes = per.groupBy("_b").agg(F.sum("neg").alias("_bn"))
    w_off = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_off"))
    w_in = Window.partitionBy("_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = per.withColumn("_below", F.coalesce(F.sum("neg").over(w_in), F.lit(0))).join(F.broadcast(offsets), "_b")
    agg = below.agg(
        F.sum(F.col("pos") * (F.col("_below") + F.col("_off") + F.col("neg") / 2.0)).alias("_u"),
        F.sum("pos").alias("_p"),
        F.sum("neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_u") / (F.col("_p") * F.col("_n")))
    return agg.select((round_half_even(auc, digits) if digits is not None else auc).alias("auc"))


def fit_and_score(
    table: DataFrame,
    cols: Sequence[str],
    split: DataFrame,
    label: str = "passed",
    trees: int = 300,
    seed: int = 42,
    entity: str = "Student_ID",
    max_fit_rows: int = MAX_FIT_ROWS,
) -> tuple[DataFrame, RandomForestClassificationModel]:
    """Train on the split's training rows (class-balanced weights) and score its test rows.

    The forest is fitted on a seeded sample of about ``max_fit_rows`` training
    rows (all, if there are no more), which bounds the size of its trees; every
    test row is scored. The scores are written once to the shared folder, so the metrics read
    them without refitting or rescoring.
    """
    data = table.join(split.select(entity, "is_test"), entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = balanced_weights(fit_sample(data.where(~F.col("is_test")), max_fit_rows, seed, entity), label)
        model = fit_forest(train, cols, label, "weight", trees, seed)
        scored = stage(score(model, data.where(F.col("is_test")), cols, (entity, label)), "forest-scores")
    finally:
        data.unpersist()
    return scored, model


def evaluate(scored: DataFrame, label: str = "passed") -> DataFrame:
    """Accuracy, F1 and AUC of a scored test set in one row (unrounded)."""
    m = classification_metrics(scored, label, digits=None)
    a = roc_auc(scored, label, digits=None)
    return m.join(F.broadcast(a), how="cross")
