"""Weekly behaviour features and the summaries built on them.

The weekly table has its counts from one aggregate per (entity, week_start),
where partial aggregation on every map task leaves at most one row per key and
task before the exchange. Distinct days are an OR of weekday bits. Distinct
sessions are counted beside it from bare (entity, week_start, session) keys, so
a week with very many sessions (a shared classroom account) is spread over many
tasks, no group is collected into a set, and no task holds all counts of every
session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.config import (
    ACT_PREFIX,
    DEFAULT_ROLES,
    TIME_BIN_NAMES,
    TIME_BINS,
    TIME_PREFIX,
    LogRoles,
    action_columns,
    shape_columns,
    time_columns,
)
from cadence.operators.common import with_totals
from cadence.functions import (
    event_date,
    hour_of,
    ratio_or_zero,
    round_half_even,
    time_bin,
    week_start,
    weekday_bit,
)

WEEK = "week_start"


def clean_events(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Events that can be placed: entity and time both present. Repeated rows are kept."""
    return events.where(F.col(roles.entity).isNotNull() & F.col(roles.time).isNotNull())


def with_calendar(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Add hour, event_date, week_start (Monday) and the four-bin time of day."""
    ts = F.col(roles.time)
    return (
        events.withColumn("hour", hour_of(ts))
        .withColumn("event_date", event_date(ts))
        .withColumn(WEEK, week_start(ts))
        .withColumn("time_bin", time_bin(F.col("hour")))
    )


def calendar_parts(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Every timed event with its hour, date, Monday week start and time-of-day bin."""
    return with_calendar(events.where(F.col(roles.time).isNotNull()), roles).select(
        roles.entity, roles.time, roles.action, "hour", "event_date", WEEK, "time_bin"
    )


def filter_actions(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Keep events whose action is exactly one of the behavioural actions (case and blanks matter)."""
    return events.where(F.col(roles.action).isin(list(roles.actions)))


def action_count_columns(roles: LogRoles) -> list[Column]:
    a = F.col(roles.action)
    return [F.count_if(a == F.lit(x)).alias(ACT_PREFIX + x) for x in roles.actions]


def time_count_columns(hour: Column) -> list[Column]:
    out = [F.count_if(hour.between(lo, hi)).alias(TIME_PREFIX + name) for name, lo, hi in TIME_BINS]
    covered = None
    for _, lo, hi in TIME_BINS:
        c = hour.between(lo, hi)
        covered = c if covered is None else covered | c
    out.append(F.count_if(~covered).alias(TIME_PREFIX + TIME_BIN_NAMES[-1]))
    return out


def session_grain(ev: DataFrame, roles: LogRoles, counts: Sequence[Column]) -> DataFrame:
    """One row per (entity, week_start, session): ``counts``, the weekday bit mask ``_days`` and ``_n`` events.

    A null session is one group of its own per entity-week.
    """
    return ev.groupBy(
        F.col(roles.entity), week_start(roles.time).alias(WEEK), F.col(roles.session).alias("_session")
    ).agg(
        *counts,
        F.bit_or(weekday_bit(event_date(roles.time))).alias("_days"),
        F.count(F.lit(1)).alias("_n"),
    )


def weekly_features(
    events: DataFrame, roles: LogRoles = DEFAULT_ROLES, min_actions: int = 1
) -> DataFrame:
    """One behaviour vector per entity and week.

    Columns: entity, week_start, one ``act__`` count per behavioural action
    (exact match), four ``time__`` counts over all events, ``n_sessions``
    (distinct non-null sessions), ``active_days`` (distinct dates) and
    ``total_actions`` (all events, logins and unknown actions included).
    Weeks with fewer than ``min_actions`` events are dropped.
    """
    keys = [roles.entity, WEEK]
    counts = weekly_counts(events, roles, min_actions)
    named = clean_events(events, roles).where(F.col(roles.session).isNotNull())
    sessions = named.select(roles.entity, week_start(roles.time).alias(WEEK), roles.session).distinct()
    sessions = sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sessions"))
    names = [*action_columns(roles.actions), *time_columns(), "n_sessions", "active_days", "total_actions"]
    # One narrow row per week to look up, so neither side has to be sorted.
    return counts.join(sessions.hint("shuffle_hash"), keys, "left").fillna(0, ["n_sessions"]).select(*keys, *names)


def weekly_counts(events: DataFrame, roles: LogRoles = DEFAULT_ROLES, min_actions: int = 1) -> DataFrame:
    """``weekly_features`` without ``n_sessions``: one aggregate over the events."""
    days = F.bit_or(weekday_bit(event_date(roles.time)))
    return (
        clean_events(events, roles)
        .groupBy(F.col(roles.entity), week_start(roles.time).alias(WEEK))
        .agg(
            *action_count_columns(roles),
            *time_count_columns(hour_of(roles.time)),
            F.bit_count(days).cast("bigint").alias("active_days"),
            F.count(F.lit(1)).alias("total_actions"),
        )
        .where(F.col("total_actions") >= min_actions)
    )


def weekly_action_counts(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Wide, zero-filled count of each behavioural action per entity-week, in vocabulary order."""
    return weekly_counts(events, roles).select(roles.entity, WEEK, *action_columns(roles.actions))


def weekly_time_counts(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Count of all events per entity-week in each of the four time-of-day bins."""
    return weekly_counts(events, roles).select(roles.entity, WEEK, *time_columns())


def weekly_volume(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Distinct sessions, distinct days and event count per entity-week."""
    return weekly_features(events, roles).select(
        roles.entity, WEEK, "n_sessions", "active_days", "total_actions"
    )


def active_weeks(
    events: DataFrame, min_actions: int = 1, roles: LogRoles = DEFAULT_ROLES
) -> DataFrame:
    """Entity-weeks whose event count reaches ``min_actions`` (a HAVING after the aggregate)."""
    ev = clean_events(events, roles)
    return (
        ev.groupBy(F.col(roles.entity), week_start(roles.time).alias(WEEK))
        .agg(F.count(F.lit(1)).alias("total_actions"))
        .where(F.col("total_actions") >= min_actions)
    )


def panel_summary(weekly: DataFrame, entity: str = "Student_ID", n_feature_cols: int = 22) -> DataFrame:
    """One row describing the panel: rows, entities, span and weeks per entity.

    Two small aggregates: weeks per entity (one row per entity), then one
    global row. The median is exact and rounded down.
    """
    per = weekly.groupBy(entity).agg(
        F.count(F.lit(1)).alias("w"), F.min(WEEK).alias("first"), F.max(WEEK).alias("last")
    )
    return per.agg(
        F.sum("w").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_students"),
        F.lit(n_feature_cols).cast("int").alias("n_feature_cols"),
        F.min("first").alias("first_week"),
        F.max("last").alias("last_week"),
        F.min("w").alias("min_weeks"),
        F.floor(F.median("w")).cast("bigint").alias("median_weeks"),
        F.max("w").alias("max_weeks"),
        round_half_even(F.avg("w"), 4).alias("mean_weeks"),
    )


def action_totals(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Total of each behavioural action over the whole log, largest first.

    A single global aggregate (partial counts per partition, one tiny final
    merge), unpivoted into one row per action so that unseen actions appear
    with 0.
    """
    ev = clean_events(events, roles)
    wide = ev.agg(*action_count_columns(roles))
    cols = action_columns(roles.actions)
    long = wide.unpivot([], cols, "feature", "total")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("total").desc(), F.col("feature").asc())
    return long.select("feature", "total", F.row_number().over(w).cast("int").alias("rank"))


def time_distribution(events: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """Share of all events in each of the four time-of-day bins (one row per bin, empty ones too)."""
    ev = clean_events(events, roles)
    wide = ev.agg(*time_count_columns(hour_of(roles.time)), F.count(F.lit(1)).alias("_all"))
    long = wide.unpivot(["_all"], time_columns(), "bin", "n")
    return long.select(
        F.substring(F.col("bin"), len(TIME_PREFIX) + 1, 100).alias("bin"),
        F.col("n"),
        round_half_even(F.try_divide(F.col("n") * F.lit(100.0), F.col("_all")), 4).alias("pct"),
    )


def distinct_counts(panel_keys: DataFrame, demographics: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Panel rows plus distinct entities, grades, schools and states (values as stored)."""
    dim = demographics.select(entity, "Grade_Level", "School_ID", "State").dropDuplicates([entity])
    joined = panel_keys.select(entity, WEEK).distinct().join(dim, entity, "left")
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(entity).alias("n_students"),
        F.count_distinct("Grade_Level").alias("n_grades"),
        F.count_distinct("School_ID").alias("n_schools"),
        F.count_distinct("State").alias("n_states"),
    )


def l1_normalize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Divide each value by the row's sum over ``cols``; a zero sum counts as 1."""
    total = None
    for c in cols:
        total = F.col(c) if total is None else total + F.col(c)
    return df.select(*keep, *[ratio_or_zero(F.col(c), total).alias(c) for c in cols])


def normalized_shape(weekly: DataFrame, entity: str = "Student_ID", cols: Sequence[str] | None = None) -> DataFrame:
    """The 19 action and time counts of each entity-week as shares of their joint total."""
    return l1_normalize(weekly, cols or shape_columns(), keep=(entity, WEEK))


def scaling_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population mean and deviation of each column: one global aggregate, one row."""
    return df.agg(
        *[F.avg(c).alias(f"_m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"_s_{i}") for i, c in enumerate(cols)],
    )


def apply_scaling(
    df: DataFrame, stats: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), eps: float = 1e-8
) -> DataFrame:
    """Z-score ``cols`` with the one-row ``stats``; a deviation below ``eps`` gives 0."""
    joined = with_totals(df, stats)
    out = [
        F.when(F.col(f"_s_{i}") < eps, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_m_{i}")) / F.col(f"_s_{i}"))
        .alias(c)
        for i, c in enumerate(cols)
    ]
    return joined.select(*keep, *out)


def standardize(
    df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), eps: float = 1e-8
) -> DataFrame:
    """Z-score each column with its population mean and deviation over all rows.

    A column whose deviation is below ``eps`` becomes 0. The moments are one
    global aggregate (a single row), attached to every row by broadcast.
    """
    return apply_scaling(df, scaling_stats(df, cols), cols, keep, eps)


def standardized_features(weekly: DataFrame, entity: str = "Student_ID", eps: float = 1e-8) -> DataFrame:
    """Joint-sum proportions of the 19 shape columns, z-scored over all entity-weeks."""
    cols = shape_columns()
    return standardize(normalized_shape(weekly, entity, cols), cols, keep=(entity, WEEK), eps=eps)


def entity_profile(weekly: DataFrame, entity: str = "Student_ID", actions: Sequence[str] | None = None) -> DataFrame:
    """Whole-period behaviour profile per entity.

    Weekly counts are summed per entity first; then the action block is
    divided by its own sum and the time block by its own sum (each 0 when
    its sum is 0). Volumes are summed and ``n_weeks`` counts active weeks.
    """
    acts = action_columns(tuple(actions)) if actions else action_columns()
    times = time_columns()
    summed = weekly.groupBy(entity).agg(
        *[F.sum(c).alias(c) for c in acts + times],
        F.sum("total_actions").cast("bigint").alias("total_actions"),
        F.sum("n_sessions").cast("bigint").alias("n_sessions"),
        F.sum("active_days").cast("bigint").alias("active_days"),
        F.count(F.lit(1)).alias("n_weeks"),
    )

    def block(cols):
        tot = None
        for c in cols:
            tot = F.col(c) if tot is None else tot + F.col(c)
        return [ratio_or_zero(F.col(c), tot).alias(c) for c in cols]

    return summed.select(entity, *block(acts), *block(times), "total_actions", "n_sessions", "active_days", "n_weeks")
