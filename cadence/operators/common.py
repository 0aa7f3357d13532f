"""Small building blocks shared by several operators.

* :func:`with_totals` attaches a one-row aggregate to every row.
* :func:`dense_grid` fills a long count table with zero cells.
* :func:`bucketed_rank` gives exact row numbers within a group without
  sending the whole group to one task.
* :func:`exact_quantiles` gives exact interpolated quantiles per key without
  holding all of a key's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of ``totals`` to every row of ``df``.

    ``totals`` must be a global aggregate (``df.agg(...)`` with no grouping),
    so it has exactly one row; it is broadcast, and the result has as many
    rows as ``df``.
    """
    return df.join(F.broadcast(totals), how="cross")


def dense_grid(
    counts: DataFrame,
    row: str,
    col: str,
    value: str = "n",
    row_values: DataFrame | None = None,
    col_values: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Complete a long ``(by, row, col, value)`` table so every row x col cell exists.

    Missing cells get 0. Both axes are gathered into sorted arrays in one
    small aggregate (their lengths are the sizes of the output grid), and the
    cells are generated by exploding them, so the result has exactly one row
    per output cell and no join between the axes is needed.
    """
    rows = (row_values if row_values is not None else counts).select(*by, F.col(row).alias("_r"))
    cols = (col_values if col_values is not None else counts).select(*by, F.col(col).alias("_c"))
    axes = rows.unionByName(cols, allowMissingColumns=True).groupBy(*by).agg(
        F.array_sort(F.collect_set("_r")).alias("_rows"),
        F.array_sort(F.collect_set("_c")).alias("_cols"),
    )
    cells = axes.select(*by, F.explode("_rows").alias(row), "_cols").select(*by, row, F.explode("_cols").alias(col))
    return cells.join(counts.select(*by, row, col, value), [*by, row, col], "left").fillna(0, [value])


def bucketed_rank(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    tie: Sequence[str] = (),
    prefix_chars: int = 3,
    out: str = "rank",
) -> DataFrame:
    """Exact 1-based row number within ``group``, ordered by a hex-string hash ``order``.

    A single ``row_number`` over a huge group would run in one task. Here
    rows are split by the first ``prefix_chars`` characters of the hash
    (which preserves its order): each bucket is ranked on its own, and the
    sizes of the earlier buckets, computed from a small count table, are
    added as an offset.
    """
    b = F.substring(F.col(order), 1, prefix_chars)
    with_b = df.withColumn("_bk_bucket", b)
    sizes = with_b.groupBy(*group, "_bk_bucket").agg(F.count(F.lit(1)).alias("_bk_n"))
    w_off = Window.partitionBy(*group).orderBy("_bk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bk_bucket", F.coalesce(F.sum("_bk_n").over(w_off), F.lit(0)).alias("_bk_off"))
    w_in = Window.partitionBy(*group, "_bk_bucket").orderBy(F.col(order), *[F.col(t) for t in tie])
    ranked = with_b.withColumn("_bk_r", F.row_number().over(w_in))
    return (
        ranked.join(offsets, [*group, "_bk_bucket"])
        .withColumn(out, (F.col("_bk_r") + F.col("_bk_off")).cast("bigint"))
        .drop("_bk_bucket", "_bk_r", "_bk_off")
    )


def md5_key(seed: int | str, *parts: Column) -> Column:
    """Hex md5 of ``'<seed>:' + parts joined by ':'``; reproducible in any engine."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(p.cast("string"))
    return F.md5(F.concat(*pieces))


def exact_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    probs: Sequence[float],
    buckets: int = 128,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``key``: ``(key, q0, q1, ...)``.

    Same rule as Spark's ``percentile``: with n non-null values sorted and
    pos = p * (n - 1), the result interpolates between the values at ranks
    floor(pos) and ceil(pos). Nulls are ignored; a key without values gets
    nulls.

    No task holds all values of a key. Values are counted per (key, value);
    ``buckets`` range cut points per key come from the mergeable
    ``percentile_approx`` sketch (they only decide the bucketing, never the
    result); bucket sizes and their running offsets locate the bucket of
    each wanted rank, and only those buckets are ranked exactly.
    """
    probs = [float(p) for p in probs]
    all_rows = df.select(key, F.col(value).cast("double").alias("_v"))
    per = all_rows.where(F.col("_v").isNotNull()).groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cut_probs = [i / buckets for i in range(1, buckets)]
    cuts = all_rows.groupBy(key).agg(
        F.percentile_approx("_v", cut_probs, accuracy).alias("_cuts"), F.count("_v").alias("_n")
    )
    bucketed = per.join(cuts.select(key, "_cuts"), key).select(
        key, "_v", "_c", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col("_v"))).alias("_b")
    )
    w_off = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bucketed.groupBy(key, "_b").agg(F.sum("_c").alias("_bc"))
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_bc").over(w_off), F.lit(0)))
    wanted = F.explode(
        F.array(*[F.struct(F.lit(i).alias("_qi"), F.lit(p).alias("_p")) for i, p in enumerate(probs)])
    )
    targets = cuts.where(F.col("_n") > 0).select(key, "_n", wanted.alias("_t")).select(
        key, F.col("_t._qi").alias("_qi"), ((F.col("_n") - 1) * F.col("_t._p")).alias("_pos")
    )
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    ranks = targets.select(key, "_qi", F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    located = ranks.join(sizes, key).where((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bc")))
    located = located.select(key, "_qi", "_r", "_b", "_off")
    needed = located.select(key, "_b").distinct()
    w_in = Window.partitionBy(key, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(needed, [key, "_b"]).withColumn("_before", F.coalesce(F.sum("_c").over(w_in), F.lit(0)))
    at = located.join(ranked, [key, "_b"]).where(
        (F.col("_r") - F.col("_off") >= F.col("_before")) & (F.col("_r") - F.col("_off") < F.col("_before") + F.col("_c"))
    ).select(key, "_qi", "_r", "_v")
    lo = at.select(key, "_qi", F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = at.select(key, "_qi", F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    q = targets.join(lo, [key, "_qi", "_lo"]).join(hi, [key, "_qi", "_hi"])
    interp = (
        F.when((F.col("_lo") == F.col("_hi")) | (F.col("_vlo") == F.col("_vhi")), F.col("_vlo"))
        .otherwise((F.col("_hi") - F.col("_pos")) * F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * F.col("_vhi"))
    )
    wide = q.groupBy(key).agg(*[F.max(F.when(F.col("_qi") == i, interp)).alias(f"q{i}") for i in range(len(probs))])
    return cuts.select(key).join(wide, key, "left")
