"""Weekly pattern discovery: k-means with restarts, quality measures, projection, profiles.

All restarts settle on a sample first and then move together: every iteration is
one pass over the cached rows, and only the centres travel to the driver. The fit with the lowest
within-cluster sum of squares is kept. The silhouette is computed on a
seeded sample of bounded size whose matrix is broadcast; the distances to
all rows are summed in vectorised NumPy inside the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cadence.config import VOLUME_COLUMNS, shape_columns
from cadence.functions import cluster_name, round_half_even
from cadence.operators.common import md5_key
from cadence.operators.features import l1_normalize
from cadence.sources.storage import stage

WEEK = "week_start"


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


@dataclass
class PatternModel:
    """A fitted k-means model with the renumbering that orders clusters by falling size."""

    model: KMeansModel
    relabel: dict[int, int]
    cost: float
    k: int

    def centres(self) -> list[np.ndarray]:
        inv = {new: old for old, new in self.relabel.items()}
        cs = self.model.clusterCenters()
        return [cs[inv[i]] for i in range(len(inv))]


def centre_tolerance(vectors: DataFrame, k: int, tol: float, features: str = "features") -> float:
    """Spark's per-centre stopping bound for a relative k-means tolerance ``tol``.

    The intended rule stops when the summed squared movement of all k centres
    is at most ``tol`` times the mean population variance of the features,
    so the bound follows the data's scale. Spark stops when every centre
    moved at most epsilon; epsilon = sqrt(tol * mean_variance / k) therefore
    implies the summed rule. One aggregate over the vectors, d numbers back.
    """
    row = vectors.select(Summarizer.metrics("variance", "count").summary(F.col(features)).alias("s")).first()["s"]
    n = int(row["count"])
    if n < 2:
        return 0.0
    mean_var = float(np.mean(row["variance"].toArray())) * (n - 1) / n
    return math.sqrt(max(tol * mean_var, 0.0) / k)


def fit_kmeans(
    vectors: DataFrame,
    k: int,
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
    features: str = "features",
    parallel: int = 10,
) -> PatternModel:
    """Best of ``n_init`` k-means fits (seeds ``seed``, ``seed + 1``, ...) by training cost.

    ``vectors`` should be persisted by the caller (see ``fit_layout``); each
    restart scans it. Up to ``parallel`` restarts are submitted at once as
    concurrent Spark jobs: every iteration is a short job, so on small inputs
    one fit leaves most executors idle and the restarts fill them. The choice
    of the best fit does not depend on the order in which they finish.

    ``tol`` is relative: iterations stop once the summed squared movement of
    the k centres is at most ``tol`` times the mean feature variance (see
    ``centre_tolerance``).
    """
    epsilon = centre_tolerance(vectors, k, tol, features)

    def one(i: int) -> tuple[float, int, KMeansModel]:
        km = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=epsilon, featuresCol=features, predictionCol="_pred")
        m = km.fit(vectors)
        return float(m.summary.trainingCost), i, m

    workers = max(1, min(parallel, n_init))
    if workers == 1:
        fits = [one(i) for i in range(n_init)]
    else:
        with ThreadPoolExecutor(max_workers=workers) as pool:
            fits = list(pool.map(one, range(n_init)))
    best_cost, _, best = min(fits, key=lambda t: (t[0], t[1]))
    sizes = list(best.summary.clusterSizes)
    centres = best.clusterCenters()
    # Renumber by falling size; ties by the smallest centre coordinates.
    order = sorted(range(len(sizes)), key=lambda j: (-sizes[j], tuple(centres[j])))
    relabel = {old: new for new, old in enumerate(order)}
    return PatternModel(best, relabel, best_cost, k)


def fit_layout(vectors: DataFrame, keys: Sequence[str], rows_per_partition: int = 50_000) -> DataFrame:
    """Persist ``vectors`` in an order and a partitioning that depend on their ``keys`` alone.

    MLlib draws its first centres by partition and row position, so without a
    fixed layout the labels would change with the session's shuffle settings.
    Each iteration is a job that visits every partition; about
    ``rows_per_partition`` rows in each keep that overhead small. The caller
    unpersists the result.
    """
    vec = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    want = max(1, -(-vec.count() // rows_per_partition))
    placed = vec.repartition(want, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    placed.count()
    vec.unpersist()
    return placed


def assign(pm: PatternModel, vectors: DataFrame, keep: Sequence[str], out: str = "cluster") -> DataFrame:
    """Nearest-centre label of every row, renumbered by falling cluster size."""
    mapping = F.create_map(*[x for old, new in sorted(pm.relabel.items()) for x in (F.lit(old), F.lit(new))])
    pred = pm.model.transform(vectors)
    return pred.select(*keep, F.element_at(mapping, F.col("_pred")).cast("int").alias(out))


def kmeans_labels(
    standardized: DataFrame,
    cols: Sequence[str],
    k: int = 4,
    n_init: int = 10,
    seed: int = 42,
    keep: Sequence[str] = ("Student_ID", WEEK),
    out: str = "cluster",
) -> tuple[DataFrame, PatternModel]:
    """k-means labels for every row of an already standardised table.

    The rows are cached only while the restarts iterate over them; the
    labels are then written once to the shared folder, so the analyses that
    read them neither refit nor hold the rows in memory.
    """
    rows = fit_layout(standardized.select(*keep, *cols), keep)
    try:
        cost, centres = sweep_fits(rows, cols, [k], n_init, seed)[k][0]
        labels = stage(nearest_centres(rows, cols, {out: centres}).select(*keep, out), "kmeans-labels")
    finally:
        rows.unpersist()
    return labels, pattern_model(standardized.sparkSession, centres, cost)


def pattern_model(spark: SparkSession, centres: np.ndarray, cost: float) -> PatternModel:
    """An MLlib model with these ``centres``: fitted on them alone, each is a cluster of its own."""
    number = {tuple(c): i for i, c in reversed(list(enumerate(centres.tolist())))}
    points = spark.createDataFrame([(Vectors.dense(c),) for c in number], StructType([StructField("features", VectorUDT())])).coalesce(1)
    model = KMeans(k=max(2, len(number)), initSteps=len(number) + 1, maxIter=1, seed=0, predictionCol="_pred").fit(points)
    relabel = {old: number[tuple(c.tolist())] for old, c in enumerate(model.clusterCenters())}
    return PatternModel(model, relabel, cost, len(centres))


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest centre and its squared distance."""
    d = (centres * centres).sum(1)[:, None] - 2.0 * centres @ x.T
    return d.argmin(0), np.maximum(d.min(0) + np.einsum("ij,ij->i", x, x), 0.0)


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """One line per centre: number of rows nearest to it, their summed squared distance and summed coordinates."""
    label, cost = _nearest(x, centres)
    member = (label == np.arange(len(centres))[:, None]).astype("float64")
    return np.column_stack([member.sum(1), member @ cost, member @ x])


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each centre at the mean of its rows; one without rows stays."""
    size = sums[:, :1]
    return np.where(size > 0, sums[:, 2:] / np.maximum(size, 1.0), centres)


def _spread_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ start: each next centre is drawn in proportion to its squared distance from the others."""
    centres = sample[[rng.integers(len(sample))]]
    while len(centres) < k:
        gap = _nearest(sample, centres)[1]
        share = gap / gap.sum() if gap.sum() > 0 else None
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=share)]])
    return centres


def _starts(
    rows: DataFrame, cols: list[str], plan: list[tuple[int, int]], n: int, seed: int, bound: float, max_iter: int
) -> dict[int, np.ndarray]:
    """Starting centres of each fit in ``plan`` (k, restart): settled on ``n`` sampled rows, one task per fit."""
    spark = rows.sparkSession
    sample = spark.sparkContext.broadcast(sample_rows(rows, n, seed).select(*cols).toPandas().to_numpy(dtype="float64"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fit in (fit for pdf in batches for fit in pdf["id"]):
            k, restart = plan[fit]
            centres = _spread_centres(sample.value, k, np.random.default_rng(seed + restart))
            for _ in range(max_iter):
                before, centres = centres, _moved(centres, _sums(sample.value, centres))
                if ((centres - before) ** 2).sum() <= bound:
                    break
            yield pd.DataFrame({"id": [fit], "centres": [centres.reshape(-1)]})

    fits = spark.range(0, len(plan), 1, len(plan)).mapInPandas(run, "id bigint, centres array<double>")
    found = {r["id"]: np.array(r["centres"]).reshape(-1, len(cols)) for r in fits.collect()}
    sample.unpersist()
    return found


def _cluster_sums(rows: DataFrame, cols: list[str], fits: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Per fit, one line per cluster: size, summed squared distance, summed coordinates. One pass for all fits."""
    bc = rows.sparkSession.sparkContext.broadcast(fits)
    names = ["n", "cost", *[f"s{i}" for i in range(len(cols))]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {fit: np.zeros((len(centres), len(names))) for fit, centres in bc.value.items()}
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            for fit, centres in bc.value.items():
                sums[fit] += _sums(x, centres)
        for fit, total in sums.items():
            yield pd.DataFrame(total, columns=names).assign(fit=fit, cluster=np.arange(len(total)))

    schema = ", ".join([f"{c} double" for c in names] + ["fit int", "cluster int"])
    per = rows.select(*cols).mapInPandas(run, schema).groupBy("fit", "cluster").agg(*[F.sum(c).alias(c) for c in names])
    found = {fit: np.zeros((len(centres), len(names))) for fit, centres in fits.items()}
    for r in per.collect():
        found[r["fit"]][r["cluster"]] = r[2:]
    bc.unpersist()
    return found


def sweep_fits(
    rows: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int],
    n_init: int = 10,
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
    start_rows: int = 100_000,
) -> dict[int, list[tuple[float, np.ndarray]]]:
    """(within-cluster sum of squares, centres) of all ``n_init`` fits for every k, the best one first.

    Each fit first settles on a seeded sample of ``start_rows`` rows, which leaves
    it few steps to go. Then all fits move together over all rows: an iteration is one
    pass over ``rows`` (persisted by the caller) that updates the centres of every
    fit still moving, until it stops by the same relative tolerance as
    ``fit_kmeans``. Centres are in order of falling cluster size.
    """
    cols = list(cols)
    plan = [(k, i) for k in ks for i in range(n_init)]
    spread = rows.agg(*[F.var_pop(c) for c in cols]).first()
    bound = tol * float(np.mean([v or 0.0 for v in spread]))
    centres = _starts(rows, cols, plan, start_rows, seed, bound, max_iter)
    moving = set(centres)
    for _ in range(max_iter):
        for fit, sums in _cluster_sums(rows, cols, {f: centres[f] for f in sorted(moving)}).items():
            moved = _moved(centres[fit], sums)
            if ((moved - centres[fit]) ** 2).sum() <= bound:
                moving.discard(fit)
            centres[fit] = moved
        if not moving:
            break
    costs = {}
    for fit, sums in _cluster_sums(rows, cols, centres).items():
        costs[fit] = float(sums[:, 1].sum())
        by_size = sorted(range(len(sums)), key=lambda j: (-sums[j, 0], tuple(centres[fit][j])))
        centres[fit] = centres[fit][by_size]
    order = {k: sorted((f for f, (j, _) in enumerate(plan) if j == k), key=lambda f: (costs[f], f)) for k in ks}
    return {k: [(costs[f], centres[f]) for f in fits] for k, fits in order.items()}


def cheapest_match(cost: np.ndarray) -> np.ndarray:
    """The column matched with each row of a square matrix so that the summed cost is least.

    Rows join one by one; each takes the shortest path of exchanges to a free
    column under prices that keep all matched pairs as cheap as any other.
    """
    n = len(cost)
    row_price, price = np.zeros(n), np.zeros(n + 1)
    owner = np.full(n + 1, -1)  # column n stands for the row that looks for a place
    for row in range(n):
        owner[n], column = row, n
        least, before, seen = np.full(n + 1, np.inf), np.full(n + 1, n), np.zeros(n + 1, bool)
        while owner[column] >= 0:
            seen[column] = True
            asking = owner[column]
            gap = np.append(cost[asking] - row_price[asking] - price[:n], np.inf)
            closer = ~seen & (gap < least)
            least[closer], before[closer] = gap[closer], column
            column = int(np.where(seen, np.inf, least).argmin())
            step = least[column]
            row_price[owner[seen]] += step
            price[seen] -= step
            least[~seen] -= step
        while column != n:
            owner[column] = owner[before[column]]
            column = before[column]
    match = np.empty(n, int)
    match[owner[:n]] = np.arange(n)
    return match


def centre_shift(fits: Sequence[np.ndarray]) -> float:
    """Mean distance between the centres of the first fit and those of the others, matched one to one."""
    shifts = []
    for other in fits[1:]:
        distance = np.sqrt(((fits[0][:, None, :] - other[None, :, :]) ** 2).sum(2))
        shifts.append(distance[np.arange(len(distance)), cheapest_match(distance)])
    return float(np.mean(shifts)) if shifts else 0.0


def nearest_centres(rows: DataFrame, cols: Sequence[str], centres: Mapping[str, np.ndarray]) -> DataFrame:
    """``rows`` with one column per entry of ``centres``: the number of the nearest centre."""
    cols, held = list(cols), dict(centres)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64")
            yield pdf.assign(**{name: _nearest(x, c)[0] for name, c in held.items()})

    schema = StructType([*rows.schema, *[StructField(name, IntegerType()) for name in held]])
    return rows.mapInPandas(run, schema)


def inertia(df: DataFrame, cols: Sequence[str], label: str = "label") -> DataFrame:
    """Sum of squared Euclidean distances of rows to their label's mean vector.

    Per label, sum over columns of count * population variance; one grouped
    aggregate with partial merging, then a one-row total.
    """
    per = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"), *[F.var_pop(c).alias(f"_v{i}") for i, c in enumerate(cols)]
    )
    within = None
    for i in range(len(cols)):
        term = F.col("_n") * F.coalesce(F.col(f"_v{i}"), F.lit(0.0))
        within = term if within is None else within + term
    return per.agg(F.sum(within).alias("inertia"))


def sample_rows(
    keys: DataFrame, n: int, seed: int = 42, entity: str = "Student_ID", week: str = WEEK
) -> DataFrame:
    """Exactly ``n`` rows without replacement, reproducible from ``seed`` (all rows if fewer).

    Rows are ranked by the md5 of ``'<seed>:<entity>:<yyyy-MM-dd>'``. The rows
    are first counted per leading four hex digits (at most 65,536 counts), so
    that only about ``n`` of them reach the final ranking. ``keys`` is read twice.
    """
    h = md5_key(seed, F.col(entity), F.date_format(F.col(week), "yyyy-MM-dd"))
    hashed = keys.withColumn("_h", h)
    prefix = F.substring("_h", 1, 4)
    counts = hashed.groupBy(prefix.alias("p")).agg(F.count(F.lit(1)).alias("n")).where("p is not null").orderBy("p")
    seen, last = 0, "ffff"
    for row in counts.collect():
        seen += row["n"]
        if seen >= n:
            last = row["p"]
            break
    kept = hashed.where(F.col("_h").isNull() | (prefix <= last))
    return kept.orderBy(F.col("_h").asc_nulls_last(), entity, week).limit(n).drop("_h")


def _label_distances(sample: np.ndarray, own: np.ndarray, cols: list[str], labels: list[str], block: int = 50):
    """Per partition: summed distances from every sampled row to the rows of each label, for all columns of ``labels``."""
    sq = (sample * sample).sum(1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        counts: dict[tuple[int, int], int] = {}
        space = np.empty((block, len(sample)))  # one small block for all distances stays in the processor's cache
        for pdf in batches:
            for values, rows in pdf.groupby(labels):
                x = rows[cols].to_numpy(dtype="float64")
                total = np.zeros(len(sample))
                for i in range(0, len(x), block):
                    part = x[i : i + block]
                    d = np.matmul(-2.0 * part, sample.T, out=space[: len(part)])
                    d += (part * part).sum(1)[:, None] + sq[None, :]
                    total += np.sqrt(np.maximum(d, 0.0, out=d), out=d).sum(0)
                for key in enumerate(values):
                    sums[key] = sums.get(key, 0.0) + total
                    counts[key] = counts.get(key, 0) + len(x)
        for (of, value), total in sums.items():
            mine = own[:, of] == value
            yield pd.DataFrame({"of": of, "point": np.arange(len(sample)), "own": mine, "label": value, "d": total, "n": counts[of, value]})

    return run


def silhouette(
    df: DataFrame,
    cols: Sequence[str],
    label: str = "label",
    sample_size: int = 10_000,
    seed: int = 42,
    entity: str = "Student_ID",
) -> DataFrame:
    """Mean Euclidean silhouette of a seeded sample of at most ``sample_size`` rows against all rows.

    a = mean distance to the other rows of the same label, b = smallest mean
    distance to another label's rows, s = (b - a) / max(a, b), 0 for a
    singleton. Only the rows that are scored are sampled: a and b run over the
    whole table, in one pass with the sample (``sample_size`` rows of
    ``len(cols)`` doubles) broadcast. ``label`` is an integer column.
    """
    scores = silhouettes(df, cols, [label], sample_size, seed, entity)
    return scores.agg(F.max("score").alias("score"))


def silhouettes(
    df: DataFrame,
    cols: Sequence[str],
    labels: Sequence[str],
    sample_size: int = 10_000,
    seed: int = 42,
    entity: str = "Student_ID",
) -> DataFrame:
    """The ``silhouette`` of each label column as ``(label, score)``; all columns share one pass and its distances."""
    cols, labels = list(cols), list(labels)
    rows = df.select(*[F.col(c).cast("bigint").alias(c) for c in labels], *cols)
    local = sample_rows(df, sample_size, seed, entity).select(*labels, *cols).toPandas()
    spark = df.sparkSession
    if local.empty:
        return spark.createDataFrame([(c, None) for c in labels], "label string, score double")
    bc = spark.sparkContext.broadcast((local[cols].to_numpy(dtype="float64"), local[labels].to_numpy()))

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _label_distances(*bc.value, cols, labels)(batches)

    sums = rows.mapInPandas(per_partition, "of int, point int, own boolean, label bigint, d double, n bigint")
    per = sums.groupBy("of", "point", "own", "label").agg(F.sum("d").alias("d"), F.sum("n").alias("n"))
    near = per.groupBy("of", "point").agg(
        F.max(F.when(F.col("own") & (F.col("n") > 1), F.col("d") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(~F.col("own"), F.col("d") / F.col("n"))).alias("b"),
    )
    s = F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))
    name = F.element_at(F.array(*[F.lit(c) for c in labels]), F.col("of") + 1)
    return near.groupBy(name.alias("label")).agg(F.avg(F.coalesce(s, F.lit(0.0))).alias("score"))


def _tile_distances(cols: list[str], labels: list[int], rows_at_once: int = 50):
    """Summed distances between the points of two blocks, per point and label of the other block."""
    names = np.array(labels)

    def weights(points: pd.DataFrame) -> np.ndarray:
        return (points["label"].to_numpy()[:, None] == names[None, :]) * points["n"].to_numpy(dtype="float64")[:, None]

    def run(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        a, b = pdf[pdf["block"] == key[0]], pdf[pdf["block"] == key[1]]
        x, y = a[cols].to_numpy(dtype="float64"), b[cols].to_numpy(dtype="float64")
        wa, wb = weights(a), weights(b)
        of_a, of_b = np.zeros(wa.shape), np.zeros(wb.shape)
        length = (y * y).sum(1)
        for at in range(0, len(x), rows_at_once):
            part = x[at : at + rows_at_once]
            total = (part * part).sum(1)[:, None] + length[None, :]
            d = total - 2.0 * part @ y.T
            i, j = np.nonzero(d <= 1e-9 * total)  # too close for this formula
            d[i, j] = ((part[i] - y[j]) ** 2).sum(1)
            d = np.sqrt(d)
            of_a[at : at + rows_at_once] = d @ wb
            of_b += d.T @ wa[at : at + rows_at_once]
        sides = [(a, of_a)] if key[0] == key[1] else [(a, of_a), (b, of_b)]
        return pd.concat(
            pd.DataFrame({"id": np.repeat(p["id"].to_numpy(), len(names)), "to": np.tile(names, len(p)), "d": sums.reshape(-1)})
            for p, sums in sides
        )

    return run


def full_silhouette(df: DataFrame, cols: Sequence[str], label: str = "label", tile_rows: int = 200_000) -> DataFrame:
    """Exact mean Euclidean silhouette over all rows: (n_weeks, score), null with fewer than two labels.

    Equal rows count as one point with a weight. Points are dealt into blocks, and
    each pair of blocks is one task that returns one sum per point and label.
    The work grows with the square of the number of points: ten times the rows
    take a hundred times as long. For very large tables, see ``silhouette``.
    """
    cols = list(cols)
    points = df.groupBy(F.col(label).cast("bigint").alias("label"), *cols).agg(F.count(F.lit(1)).alias("n"))
    points = stage(points.withColumn("id", F.monotonically_increasing_id()), "points")
    sizes = points.groupBy("label").agg(F.sum("n").alias("size"))
    counts = {r["label"]: r["size"] for r in sizes.collect()}  # one row per label
    if len(counts) < 2:
        return df.sparkSession.createDataFrame([(sum(counts.values()), None)], "n_weeks bigint, score double")
    blocks = max(8, -(-points.count() // tile_rows))
    placed = points.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = placed.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    sums = tiles.applyInPandas(_tile_distances(cols, sorted(counts)), "id bigint, to bigint, d double")
    mean = sums.groupBy("id", "to").agg(F.sum("d").alias("d")).join(F.broadcast(sizes.withColumnRenamed("label", "to")), "to")
    near = mean.join(points.select("id", "label", "n"), "id").groupBy("id", "n").agg(
        F.max(F.when((F.col("to") == F.col("label")) & (F.col("size") > 1), F.col("d") / (F.col("size") - 1))).alias("a"),
        F.min(F.when(F.col("to") != F.col("label"), F.col("d") / F.col("size"))).alias("b"),
    )
    s = F.coalesce(F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b")), F.lit(0.0))
    s = F.when(F.col("a").isNull(), 0.0).otherwise(s)
    return near.agg(F.sum("n").alias("n_weeks"), (F.sum(s * F.col("n")) / F.sum("n")).alias("score"))


def project_2d(df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Coordinates on the first two principal components of ``cols`` (over all rows).

    The vectors are cached for the fit's passes only; the projection is one
    more pass over the input.
    """
    vec = assemble(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = PCA(k=2, inputCol="features", outputCol="_pc").fit(vec)
    finally:
        vec.unpersist()
    arr = vector_to_array(F.col("_pc"))
    return model.transform(vec).select(*keep, arr[0].alias("x"), arr[1].alias("y"))


def cluster_profiles(
    weekly: DataFrame, labels: DataFrame, entity: str = "Student_ID", label: str = "label"
) -> DataFrame:
    """Size, share, mean volumes (1 decimal) and mean joint-sum proportions (4 decimals) per label."""
    cols = shape_columns()
    shares = l1_normalize(weekly, cols, keep=(entity, WEEK, *VOLUME_COLUMNS))
    j = shares.join(labels.select(entity, WEEK, label), [entity, WEEK])
    per = j.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_student_weeks"),
        round_half_even(F.avg("total_actions"), 1).alias("avg_total_actions"),
        round_half_even(F.avg("n_sessions"), 1).alias("avg_sessions"),
        round_half_even(F.avg("active_days"), 1).alias("avg_active_days"),
        *[round_half_even(F.avg(c), 4).alias(c) for c in cols],
    )
    total = F.sum("n_student_weeks").over(Window.partitionBy())
    return per.select(
        F.col(label).cast("int").alias(label),
        "n_student_weeks",
        round_half_even(F.col("n_student_weeks") * F.lit(100.0) / total, 1).alias("share_pct"),
        "avg_total_actions",
        "avg_sessions",
        "avg_active_days",
        *cols,
    )


def top_lift_features(
    weekly: DataFrame,
    labels: DataFrame,
    n: int = 6,
    entity: str = "Student_ID",
    label: str = "label",
    digits: int = 6,
) -> DataFrame:
    """The ``n`` features whose label mean most exceeds the all-weeks mean (a difference).

    Label means come from one grouped aggregate; the global mean of each
    feature is the size-weighted mean of the label means, computed over
    that k-row table, so no second pass over the weeks is needed.
    """
    cols = shape_columns()
    shares = l1_normalize(weekly, cols, keep=(entity, WEEK))
    j = shares.join(labels.select(entity, WEEK, label), [entity, WEEK])
    per = j.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols])
    long = per.unpivot([label, "_n"], cols, "feature", "mean")
    w_all = Window.partitionBy("feature")
    glob = F.sum(F.col("mean") * F.col("_n")).over(w_all) / F.sum("_n").over(w_all)
    long = long.withColumn("global_mean", glob).withColumn("lift", F.col("mean") - F.col("global_mean"))
    w = Window.partitionBy(label).orderBy(F.col("lift").desc(), F.col("feature").asc())
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select(
        F.col(label).cast("int").alias(label),
        "rank",
        "feature",
        round_half_even(F.col("mean"), digits).alias("mean"),
        round_half_even(F.col("global_mean"), digits).alias("global_mean"),
        round_half_even(F.col("lift"), digits).alias("lift"),
    )


def label_names(labels: DataFrame, names: Mapping[int, str], label: str = "label") -> DataFrame:
    """Entity-weeks per observed label with its readable name (generic name when unnamed)."""
    per = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return per.select(F.col(label).cast("int").alias(label), cluster_name(F.col(label), names).alias("name"), "n")
