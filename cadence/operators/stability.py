"""Stability of weekly labels over time: next labels, week pairs, ARI, transitions.

Windows here are partitioned by entity and ordered by week, so a window
partition holds one row per active week of one entity (bounded by the
calendar, however many events that entity logged). The list of distinct
weeks is likewise bounded by the calendar and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import round_half_even
from cadence.operators.agreement import adjusted_rand_index
from cadence.operators.common import dense_grid, with_totals

WEEK = "week_start"


def next_label(labels: DataFrame, entity: str = "Student_ID", label: str = "label") -> DataFrame:
    """Each entity-week with the entity's next labelled week, its label and the gap in days."""
    w = Window.partitionBy(entity).orderBy(WEEK)
    return labels.select(
        entity,
        WEEK,
        F.col(label).alias(label),
        F.lead(WEEK).over(w).alias("next_week"),
        F.lead(label).over(w).alias("next_label"),
    ).withColumn("gap_days", F.datediff("next_week", WEEK).cast("int"))


def adjacent_weeks(weeks: DataFrame) -> DataFrame:
    """Each distinct week paired with the next week present anywhere, and the gap in days.

    The input is reduced to its distinct weeks first (at most one row per
    calendar week), so the single ordered window runs over a tiny table.
    """
    d = weeks.select(WEEK).distinct()
    w = Window.orderBy(WEEK)
    return (
        d.select(WEEK, F.lead(WEEK).over(w).alias("next_week"))
        .where(F.col("next_week").isNotNull())
        .withColumn("gap_days", F.datediff("next_week", WEEK).cast("int"))
    )


def common_entities(keys: DataFrame, week_a: str, week_b: str, entity: str = "Student_ID") -> DataFrame:
    """Entities with rows in both given weeks (a semi-join expressed as one grouped count)."""
    wa, wb = F.to_date(F.lit(week_a)), F.to_date(F.lit(week_b))
    picked = keys.where(F.col(WEEK).isin(wa, wb))
    need = 1 if week_a == week_b else 2
    return (
        picked.groupBy(entity)
        .agg(F.count_distinct(WEEK).alias("_w"))
        .where(F.col("_w") == need)
        .select(entity)
    )


def paired_labels(labels: DataFrame, entity: str = "Student_ID", label: str = "label") -> DataFrame:
    """Labels of entities present in both weeks of each pair of neighbouring weeks of the table."""
    pairs = adjacent_weeks(labels)
    first = labels.select(entity, WEEK, F.col(label).alias("_a")).join(F.broadcast(pairs), WEEK)
    second = labels.select(entity, F.col(WEEK).alias("next_week"), F.col(label).alias("_b"))
    return first.join(second, [entity, "next_week"])


def weekly_stability(
    labels: DataFrame, entity: str = "Student_ID", label: str = "label", min_common: int = 2, digits: int | None = 6
) -> DataFrame:
    """ARI and same-label percent for every pair of neighbouring weeks of the whole table.

    Pairs sharing fewer than ``min_common`` entities are skipped.
    """
    pl = paired_labels(labels, entity, label)
    ari = adjusted_rand_index(pl, "_a", "_b", by=(WEEK, "gap_days"))
    ret = pl.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("n_common"),
        (F.avg((F.col("_a") == F.col("_b")).cast("double")) * F.lit(100.0)).alias("retention_pct"),
    )
    out = ari.join(ret, WEEK).where(F.col("n_common") >= min_common)
    r = (lambda c: round_half_even(c, digits)) if digits is not None else (lambda c: c)
    return out.select(
        WEEK,
        F.col("gap_days").cast("int"),
        F.col("n_common").cast("bigint"),
        r(F.col("ari")).alias("ari"),
        r(F.col("retention_pct")).alias("retention_pct"),
    )


def stability_summary(stability: DataFrame, digits: int = 6) -> DataFrame:
    """Unweighted mean, sample deviation, min and max ARI and mean retention over week pairs."""
    return stability.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        round_half_even(F.avg("ari"), digits).alias("mean_ari"),
        round_half_even(F.stddev_samp("ari"), digits).alias("std_ari"),
        round_half_even(F.min("ari"), digits).alias("min_ari"),
        round_half_even(F.max("ari"), digits).alias("max_ari"),
        round_half_even(F.avg("retention_pct"), digits).alias("mean_retention_pct"),
    )


def seven_day_moves(labels: DataFrame, entity: str = "Student_ID", label: str = "label", gap: int = 7) -> DataFrame:
    """(from_label, to_label) of each entity's consecutive labelled weeks exactly ``gap`` days apart."""
    nl = next_label(labels, entity, label)
    return nl.where(F.col("gap_days") == gap).select(
        F.col(label).alias("from_label"), F.col("next_label").alias("to_label")
    )


def transition_matrix(
    labels: DataFrame, entity: str = "Student_ID", label: str = "label", gap: int = 7, digits: int = 4
) -> DataFrame:
    """Row-percent transition matrix on the full grid of labels observed anywhere.

    A label with no outgoing move has an all-zero row.
    """
    moves = seven_day_moves(labels, entity, label, gap)
    counts = moves.groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("n"))
    observed = labels.select(F.col(label).alias("from_label")).distinct()
    observed_to = labels.select(F.col(label).alias("to_label")).distinct()
    grid = dense_grid(counts, "from_label", "to_label", "n", row_values=observed, col_values=observed_to)
    w = Window.partitionBy("from_label")
    tot = F.sum("n").over(w)
    return grid.select(
        "from_label",
        "to_label",
        F.col("n").cast("bigint").alias("n"),
        F.when(tot == 0, F.lit(0.0)).otherwise(round_half_even(F.col("n") * F.lit(100.0) / tot, digits)).alias("pct"),
    )


def stickiness(
    labels: DataFrame, entity: str = "Student_ID", label: str = "label", gap: int = 7, digits: int = 4
) -> DataFrame:
    """Share of each label's ``gap``-day moves that keep the same label (0 when it has none)."""
    moves = seven_day_moves(labels, entity, label, gap)
    per = moves.groupBy("from_label").agg(
        F.count(F.lit(1)).alias("n_out"),
        F.count_if(F.col("from_label") == F.col("to_label")).alias("n_stay"),
    )
    observed = labels.select(F.col(label).alias("from_label")).distinct()
    j = observed.join(per, "from_label", "left").fillna(0, ["n_out", "n_stay"])
    return j.select(
        F.col("from_label").alias("label"),
        F.col("n_out").cast("bigint"),
        F.col("n_stay").cast("bigint"),
        F.when(F.col("n_out") == 0, F.lit(0.0))
        .otherwise(round_half_even(F.col("n_stay") * F.lit(100.0) / F.col("n_out"), digits))
        .alias("pct"),
    )


def period_moves(before: DataFrame, after: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """(entity, from_label, to_label): dominant labels of the entities present in both periods."""
    first = before.select(entity, F.col("dominant_label").alias("from_label"))
    return first.join(after.select(entity, F.col("dominant_label").alias("to_label")), entity)


def move_shares(moves: DataFrame, digits: int = 4) -> DataFrame:
    """Observed moves with their count and their percentage of the label they start from."""
    counts = moves.groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("from_label"))
    return counts.withColumn("pct", round_half_even(F.col("n") * F.lit(100.0) / total, digits))


def period_stability(moves: DataFrame, digits: int = 6) -> DataFrame:
    """Entities in both periods, ARI of their labels and percent that kept theirs; nulls for fewer than two."""
    same = (F.col("from_label") == F.col("to_label")).cast("double")
    kept = moves.agg(F.count(F.lit(1)).alias("n_common"), (F.avg(same) * F.lit(100.0)).alias("kept"))
    both = with_totals(kept, adjusted_rand_index(moves, "from_label", "to_label").select("ari"))
    enough = F.col("n_common") >= 2
    return both.select(
        "n_common",
        F.when(enough, round_half_even(F.col("ari"), digits)).alias("ari"),
        F.when(enough, round_half_even(F.col("kept"), digits)).alias("retention_pct"),
    )
