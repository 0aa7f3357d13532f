"""Staff contacts compared with the behaviour pattern of the same student-week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import TEACHER_INTERACTIONS
from cadence.functions import round_half_even, week_start
from cadence.operators.common import exact_quantiles
from cadence.sources.storage import stage

WEEK = "week_start"
REVIEW = "Feedback_Review"
SUBMISSIONS = ("Assignment_Submit", "Assessment_Submit")


def weekly_contacts(interactions: DataFrame, entity: str = "Student_ID") -> DataFrame:
    """Contacts per entity-week: all, and those opened by staff."""
    timed = interactions.where(F.col(entity).isNotNull() & F.col("Timestamp").isNotNull())
    return timed.groupBy(entity, week_start("Timestamp").alias(WEEK)).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("Interaction_Type").isin(list(TEACHER_INTERACTIONS))).alias("staff_contacts"),
    )


def contacts_by_label(
    labels: DataFrame, interactions: DataFrame, entity: str = "Student_ID", label: str = "label", digits: int = 4
) -> DataFrame:
    """Per label: student-weeks, share with any contact, and contacts per week (all and staff-opened)."""
    per_week = labels.select(entity, WEEK, label).join(weekly_contacts(interactions, entity), [entity, WEEK], "left")
    per_week = per_week.fillna(0, ["contacts", "staff_contacts"])
    return per_week.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_student_weeks"),
        F.count_if(F.col("contacts") > 0).alias("weeks_with_contact"),
        round_half_even(F.avg((F.col("contacts") > 0).cast("double")) * 100.0, digits).alias("contact_pct"),
        round_half_even(F.avg("contacts"), digits).alias("contacts_per_week"),
        round_half_even(F.avg("staff_contacts"), digits).alias("staff_contacts_per_week"),
    )


def _spans(starts: DataFrame, events: DataFrame, entity: str) -> DataFrame:
    """(entity, start, at, review): each event with the latest start before it; events at a start are left out.

    The search runs within days, from the last start of an earlier day, so a
    busy account is spread over as many tasks as it has days.
    """
    rows = events.select(entity, "at", "review", F.lit(None).cast("timestamp_ntz").alias("start")).unionByName(
        starts.select(entity, "at", F.lit(None).cast("boolean").alias("review"), F.col("at").alias("start"))
    )
    rows = rows.withColumn("day", F.to_date("at"))
    earlier = Window.partitionBy(entity).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(entity, "day").agg(F.max("start").alias("last"))
    days = days.select(entity, "day", F.max("last").over(earlier).alias("before"))
    today = F.max("start").over(Window.partitionBy(entity, "day").orderBy("at"))
    placed = rows.withColumn("start", today).join(days, [entity, "day"])
    placed = placed.withColumn("start", F.coalesce("start", "before"))
    return placed.where("review is not null and start < at").select(entity, "start", "at", "review")


def feedback_follow_up(
    interactions: DataFrame, events: DataFrame, passed: DataFrame, entity: str = "Student_ID", digits: int = 4
) -> DataFrame:
    """Per kind of staff contact and pass label: contacts, share acted on, and median hours until then.

    A contact is acted on if, before the next one, the student reviews feedback
    and hands in work after that.
    """
    staff = interactions.where(F.col("Timestamp").isNotNull() & F.col("Interaction_Type").isin(list(TEACHER_INTERACTIONS)))
    staff = staff.join(passed.select(entity, "passed"), entity)
    staff = staff.select(entity, F.col("Timestamp").alias("start"), F.struct("Interaction_Type", "passed").alias("kind"))
    acts = events.where(F.col("Timestamp").isNotNull() & F.col("Action_Type").isin(REVIEW, *SUBMISSIONS))
    acts = acts.select(entity, F.col("Timestamp").alias("at"), (F.col("Action_Type") == REVIEW).alias("review"))
    inside = _spans(staff.select(entity, F.col("start").alias("at")).distinct(), acts, entity)

    seen = inside.where("review").groupBy(entity, "start").agg(F.min("at").alias("seen"))
    done = inside.where("not review").join(seen, [entity, "start"]).where("at > seen")
    done = done.groupBy(entity, "start").agg(F.min("at").alias("done"))
    took = F.col("done") - F.col("start")
    parts = {"DAY": 24.0, "HOUR": 1.0, "MINUTE": 1 / 60, "SECOND": 1 / 3600}
    hours = sum((F.extract(F.lit(part), took).cast("double") * size for part, size in parts.items()), F.lit(0.0))
    each = stage(staff.join(done, [entity, "start"], "left").select("kind", hours.alias("hours")), "follow-up")
    counts = each.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.count("hours").alias("acted"))
    return counts.join(exact_quantiles(each, "kind", "hours", [0.5]), "kind", "left").select(
        "kind.Interaction_Type",
        "kind.passed",
        F.col("n").alias("n_contacts"),
        round_half_even(100.0 * F.col("acted") / F.col("n"), digits).alias("acted_pct"),
        round_half_even(F.col("q0"), digits).alias("median_hours"),
    )
