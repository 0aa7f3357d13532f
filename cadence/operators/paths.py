"""Step-by-step paths: which action follows which."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import DEFAULT_ROLES, LogRoles
from cadence.functions import hour_of, round_half_even
from cadence.operators.common import with_totals
from cadence.sources.storage import stage


def placed_actions(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Behavioural actions that have an entity and a time."""
    return events.where(
        F.col(roles.entity).isNotNull() & F.col(roles.time).isNotNull() & F.col(roles.action).isin(list(roles.actions))
    )


def moves(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """(entity, from_action, to_action) for behavioural actions that follow each other within an entity's day.

    Exact repeated events count once; events of the same moment go by action
    name. Events are ordered within each hour, then the last action of an hour is
    tied to the first of the next active one, so a busy account-day is never
    sorted as a whole. Repeated events lie side by side in that order, so the
    sort is all that a task has to hold.
    """
    entity, time, action, session = roles.entity, roles.time, roles.action, roles.session
    kept = placed_actions(events, roles).select(entity, time, session, action, F.date_trunc("hour", time).alias("_hour"))
    hours = [entity, "_hour"]
    order = Window.partitionBy(*hours).orderBy(time, action, session)
    event = [time, action, session]
    after = [F.lead(c).over(order).alias(f"_next_{c}") for c in event]
    ordered = kept.repartition(*hours).select("*", *after, F.lag(action).over(order).alias("_before"))

    first, last = F.col("_before").isNull(), F.col(f"_next_{time}").isNull()
    repeated = F.lit(True)
    for c in event:
        repeated &= F.col(c).eqNullSafe(F.col(f"_next_{c}"))
    once = ordered.where(~repeated)
    inside = once.select(entity, F.col(action).alias("from_action"), F.col(f"_next_{action}").alias("to_action"))
    ends = ordered.where(first | last).groupBy(*hours).agg(
        F.max(F.when(first, F.col(action))).alias("first"), F.max(F.when(last, F.col(action))).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy(entity, F.to_date("_hour")).orderBy("_hour"))
    between = ends.select(entity, F.col("last").alias("from_action"), following.alias("to_action"))

    return inside.union(between).where("to_action is not null")


def navigation_flow(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """(from_action, to_action, n, pct): how often each of the :func:`moves` is made, and its share of all from there."""
    counts = moves(events, roles).groupBy("from_action", "to_action").agg(F.count(F.lit(1)).alias("n"))
    share = 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("from_action"))
    return counts.withColumn("pct", round_half_even(share, 4))


def transition_signals(
    events: DataFrame, passed: DataFrame, roles: LogRoles = DEFAULT_ROLES, digits: int = 6
) -> DataFrame:
    """How the share of each move among an entity's moves goes with ``passed`` (1 or 0).

    Every entity weighs the same, and one that never makes a move has a share of
    0 in it. These zeros are counted, not stored: mean and deviation of all
    entities follow from those that make the move.
    """
    entity = roles.entity
    # Counted before the join, which then sorts a few rows per entity and not every move.
    made = moves(events, roles).groupBy(entity, "from_action", "to_action").agg(F.count(F.lit(1)).alias("n"))
    made = made.join(passed.select(entity, "passed"), entity)
    counts = made.groupBy(entity, "passed", "from_action", "to_action").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(entity))
    shares = counts.withColumn("share", 100.0 * F.col("n") / total)
    students = counts.select(entity, "passed").distinct()
    sizes = students.agg(F.count_if(F.col("passed") == 1).alias("n1"), F.count_if(F.col("passed") == 0).alias("n0"))

    per = shares.groupBy("from_action", "to_action").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.when(F.col("passed") == 1, F.col("share")).otherwise(0.0)).alias("s1"),
        F.sum(F.when(F.col("passed") == 0, F.col("share")).otherwise(0.0)).alias("s0"),
        F.avg("share").alias("mean"),
        F.var_pop("share").alias("var"),
        (F.min("share") < F.max("share")).alias("differs"),
    )
    per = with_totals(per, sizes).withColumn("n", F.col("n1") + F.col("n0"))
    pass_share, fail_share = F.try_divide("s1", "n1"), F.try_divide("s0", "n0")
    part = F.col("k") / F.col("n")
    deviation = F.sqrt(part * F.col("var") + part * (1 - part) * F.col("mean") * F.col("mean"))
    r = (pass_share - fail_share) * F.sqrt(F.col("n1") * F.col("n0")) / F.col("n") / deviation
    varies = (F.col("differs") | (F.col("k") < F.col("n"))) & (F.col("n1") > 0) & (F.col("n0") > 0)
    out = per.select(
        "from_action",
        "to_action",
        round_half_even(pass_share, digits).alias("pass_share"),
        round_half_even(fail_share, digits).alias("fail_share"),
        F.when(varies, round_half_even(r, digits)).alias("correlation"),
    )
    # At most one row per pair of actions, so one task can rank them.
    order = Window.orderBy(F.abs("correlation").desc_nulls_last(), "from_action", "to_action")
    return out.withColumn("rank", F.when(F.col("correlation").isNotNull(), F.row_number().over(order)))


def _longer_paths(frequent: list[tuple[int, ...]], n_actions: int) -> list[tuple[int, ...]]:
    """Paths of one more action that stay frequent, as far as known, whichever action is left out."""
    known = set(frequent)
    grown = (path + (action,) for path in sorted(frequent) for action in range(n_actions))
    return [path for path in grown if all(path[:i] + path[i + 1 :] in known for i in range(len(path)))]


def _days_with(days: DataFrame, paths: list[tuple[int, ...]], n_actions: int) -> dict[tuple[int, ...], int]:
    """How many rows of ``days`` contain each of ``paths`` (sorted). One pass; a task sends one count per path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(paths), dtype="int64")
        for batch in batches:
            actions = batch.column(0).flatten().to_numpy()
            ends = batch.column(0).value_lengths().to_numpy().cumsum(dtype="int64")
            starts = np.append(0, ends)[:-1]
            places, none = np.arange(1, len(actions) + 1), len(actions) + 1
            # after[a][i] is the place behind the first a from place i on.
            after = [
                np.append(np.minimum.accumulate(np.where(actions == a, places, none)[::-1])[::-1], [none, none])
                for a in range(n_actions)
            ]
            for prefix, same in groupby(enumerate(paths), key=lambda numbered: numbered[1][:-1]):
                at, end = starts, ends
                for action in prefix:
                    at = after[action][at]
                    at, end = at[at <= end], end[at <= end]
                for i, path in same:
                    counts[i] += np.count_nonzero(after[path[-1]][at] <= end)
        yield pa.RecordBatch.from_pydict({"path": np.arange(len(paths)), "n": counts})

    per_task = days.select("actions").mapInArrow(run, "path bigint, n bigint")
    return {paths[r["path"]]: r["n"] for r in per_task.groupBy("path").agg(F.sum("n").alias("n")).collect()}


def frequent_day_paths(
    events: DataFrame, percent: int = 5, shortest: int = 3, roles: LogRoles = DEFAULT_ROLES
) -> DataFrame:
    """(path, n_actions, n_days, pct): ordered lists of actions that at least ``percent`` of all entity-days contain.

    Other actions may lie between those of a path. Exact repeated events count
    once; events of the same moment go by action name. A day is one row, so an
    entity's day has to fit in a task. Paths grow by one action per pass over the
    days, and only from frequent ones, until none is left; no length ends the
    search. Days stay where they are: only counts are sent.
    """
    entity, time, action = roles.entity, roles.time, roles.action
    kept = placed_actions(events, roles).select(entity, time, roles.session, action, F.to_date(time).alias("day"))
    kept = kept.repartition(entity, "day").dropDuplicates()
    steps = F.array_sort(F.collect_list(F.struct(time, action)))
    steps = kept.groupBy(entity, "day").agg(steps.alias("steps")).select(F.col("steps").getField(action).alias("steps"))
    names = F.array(*[F.lit(a) for a in roles.actions])
    numbers = F.transform("steps", lambda a: (F.array_position(names, a) - 1).cast("tinyint"))
    days = stage(steps.select(numbers.alias("actions")), "day-sequences")

    n, found, frequent = days.count(), [], [()]
    while frequent := _longer_paths(frequent, len(roles.actions)):
        counts = _days_with(days, frequent, len(roles.actions))
        frequent = [path for path in frequent if n and 100 * counts.get(path, 0) >= percent * n]
        found += [(" > ".join(roles.actions[a] for a in p), len(p), counts[p]) for p in frequent if len(p) >= shortest]
    paths = events.sparkSession.createDataFrame(found, "path string, n_actions int, n_days bigint")
    return paths.withColumn("pct", round_half_even(100.0 * F.col("n_days") / F.lit(n), 4))
