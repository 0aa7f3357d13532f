"""Data preparation rules: school calendar, enrolment days, event enrichment,
subjects, marker-based sessions, interaction roles and course results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import (
    ACTION_CATEGORIES,
    LOGIN_ACTION,
    LOGOUT_ACTION,
    STUDENT_INTERACTIONS,
    TEACHER_INTERACTIONS,
)
from cadence.functions import day_part, grade_number, hour_of, school_stage, strip_all_whitespace, trim_whitespace
from cadence.operators.context import one_row_per_entity


def working_days(holidays: DataFrame, start: str, end: str) -> DataFrame:
    """Monday-to-Friday dates from ``start`` to ``end`` (both included) that are not holidays.

    The date range is generated from one row (its size is the length of the
    range); holidays are removed with an anti-join.
    """
    spark = holidays.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day")
    )
    wd = days.where(F.weekday("day") < 5).withColumn("day_of_week", (F.weekday("day") + 1).cast("int"))
    hol = holidays.select(F.col("Holiday_Date").alias("day")).distinct()
    return wd.join(F.broadcast(hol), "day", "left_anti")


def enrolled_days(dim: DataFrame, calendar: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """School days inside each enrolment (both ends included) and the enrolment span in days.

    Each enrolment is expanded to its calendar dates and equi-joined to the
    calendar (bounded by the length of the school year, broadcast), which
    avoids a range join.
    """
    d = one_row_per_entity(dim.select(entity, "Enrollment_Start", "Enrollment_End"), entity)
    span = F.greatest(F.lit(1), F.datediff("Enrollment_End", "Enrollment_Start") + 1).cast("int")
    expanded = d.where(F.col("Enrollment_Start") <= F.col("Enrollment_End")).select(
        entity,
        F.explode(F.sequence("Enrollment_Start", "Enrollment_End")).alias("day"),
        span.alias("span_days"),
    )
    return expanded.join(F.broadcast(calendar.select("day")), "day").select(entity, "day", "span_days")


def enrich_events(events: DataFrame) -> DataFrame:
    """Resource category of each action and the three-bin day part of each event."""
    lookup = F.create_map(*[x for k, v in ACTION_CATEGORIES.items() for x in (F.lit(k), F.lit(v))])
    return events.select(
        "Student_ID",
        "Timestamp",
        "Action_Type",
        F.try_element_at(lookup, F.col("Action_Type")).alias("category"),
        day_part(hour_of("Timestamp")).alias("day_part"),
    )


def explode_subjects(dim: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """One row per entity and distinct listed subject, with the school stage of its grade."""
    d = one_row_per_entity(dim.select(entity, "Grade_Level", "Subjects"), entity)
    pieces = F.filter(
        F.transform(F.split(F.col("Subjects"), ";"), lambda s: trim_whitespace(s)), lambda s: s != F.lit("")
    )
    return d.select(
        entity,
        school_stage(grade_number(F.col("Grade_Level"))).alias("stage"),
        F.explode(F.array_distinct(pieces)).alias("subject"),
    )


def marker_sessions(
    events: DataFrame,
    open_marker: str = LOGIN_ACTION,
    close_marker: str = LOGOUT_ACTION,
    entity: str = "Student_ID",
) -> DataFrame:
    """Sessions recovered from open and close markers, independent of any session id.

    Per entity, events are ordered by time (open markers first at equal
    times, then action); each open marker starts a new session, events before
    the first one form session 0. Exact repeated rows count once.

    The running count of open markers is computed in two levels so that an
    entity with a huge share of the rows is spread over many tasks: rows are
    partitioned by (entity, day, hour), numbered inside that block, and offset
    by the open markers of the entity's earlier blocks (a running sum over the
    small per-block table). Repeated rows are dropped inside the same partitioned
    sort, ordered by every column so that copies are neighbours, instead of
    a separate full-width ``distinct`` shuffle of the log.
    """
    ev = events.where(F.col(entity).isNotNull() & F.col("Timestamp").isNotNull())
    others = [c for c in ev.columns if c not in (entity, "Timestamp", "Action_Type")]
    ev = ev.withColumn("_open", (F.col("Action_Type") == F.lit(open_marker)).cast("int"))
    # Day and hour are never null here; saying so up front keeps both branches
    # below identical, so the shuffle of the log is computed once and reused.
    ev = ev.withColumn("_blk", F.to_date(F.col("Timestamp"))).withColumn("_hr", F.hour(F.col("Timestamp")))
    ev = ev.where(F.col("_blk").isNotNull() & F.col("_hr").isNotNull())
    block = [entity, "_blk", "_hr"]
    order = [F.col("Timestamp"), F.col("_open").desc(), F.col("Action_Type"), *[F.col(c) for c in others]]
    w_day = Window.partitionBy(*block).orderBy(*order)
    # A copy equals its predecessor in every column; the first row of a block
    # never does, as its predecessor's Timestamp is null.
    same = F.lit(True)
    for c in ("Timestamp", "Action_Type", *others):
        same = same & F.lag(F.col(c)).over(w_day).eqNullSafe(F.col(c))
    ev = ev.withColumn("_copy", same).where(~F.col("_copy")).drop("_copy")
    per_block = ev.groupBy(*block).agg(F.sum("_open").alias("_bo"))
    w_off = Window.partitionBy(entity).orderBy("_blk", "_hr").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*block, F.coalesce(F.sum("_bo").over(w_off), F.lit(0)).alias("_off"))
    w_in = w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ev.withColumn("_run", F.sum("_open").over(w_in)).join(offsets, block)
    numbered = numbered.withColumn("session_no", (F.col("_run") + F.col("_off")).cast("bigint"))
    return numbered.groupBy(entity, "session_no").agg(
        F.min("Timestamp").alias("start_ts"),
        F.max("Timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.bool_or(F.col("Action_Type") == F.lit(close_marker)).alias("closed"),
    )


def sender_roles(interactions: DataFrame) -> DataFrame:
    """Teacher or Student as the opener of each interaction; other types have no known sender."""
    t = F.col("Interaction_Type")
    role = (
        F.when(t.isin(list(TEACHER_INTERACTIONS)), F.lit("Teacher"))
        .when(t.isin(list(STUDENT_INTERACTIONS)), F.lit("Student"))
        .otherwise(F.lit(None).cast("string"))
    )
    return interactions.select("Interaction_ID", "Student_ID", "Interaction_Type", role.alias("sender_role"))


def course_results(outcomes: DataFrame, min_grade: int = 60, min_completion: int = 70) -> DataFrame:
    """Scores clamped to 0-100 and pass/fail from the grade and completion thresholds."""

    def clamp(c: str):
        # greatest/least skip nulls, so a missing score is kept missing explicitly.
        v = F.col(c)
        return F.when(v.isNull(), F.lit(None)).otherwise(F.least(F.greatest(v, F.lit(0)), F.lit(100))).cast("bigint")

    d = outcomes.distinct()
    grade = clamp("Final_Grade")
    pf = F.when((grade >= min_grade) & (F.col("Course_Completion_Percentage") >= min_completion), F.lit("Pass")).otherwise(
        F.lit("Fail")
    )
    stored = F.lower(strip_all_whitespace(F.col("Pass_Fail")))
    return d.select(
        "Student_ID",
        "Subject",
        grade.alias("final_grade"),
        clamp("Assignment_Average").alias("assignment_avg"),
        clamp("Quiz_Average").alias("quiz_avg"),
        clamp("Standardized_Test_Score").alias("test_score"),
        F.col("Course_Completion_Percentage").alias("completion"),
        pf.alias("pass_fail"),
        F.coalesce(stored == F.lower(pf), F.lit(False)).alias("stored_agrees"),
    )
