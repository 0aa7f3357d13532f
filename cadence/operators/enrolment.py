"""How long students stay enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import round_half_even
from cadence.operators.context import one_row_per_entity
from cadence.operators.prediction import early_dominant_label


def withdrawal_by_pattern(
    labels: DataFrame, demographics: DataFrame, n_weeks: int = 4, entity: str = "Student_ID", digits: int = 6
) -> DataFrame:
    """Share of students still enrolled, per dominant early pattern and day after the early window.

    This is the product-limit estimate: students whose enrolment ends without a
    withdrawal count until that day, as nothing is known of them after it. There
    is a row for day 0 and for every day on which a student withdrew.
    """
    first = labels.groupBy(entity).agg(F.min("week_start").alias("first"))
    people = one_row_per_entity(demographics.select(entity, "Enrollment_End", "Withdrawn"), entity)
    stay = F.datediff("Enrollment_End", F.date_add("first", 7 * n_weeks))
    stays = early_dominant_label(labels, n_weeks, entity).join(first, entity).join(people, entity)
    stays = stays.select("dominant_label", stay.alias("day"), F.col("Withdrawn").cast("int").alias("gone")).where("day >= 0")
    days = stays.groupBy("dominant_label", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("gone").alias("gone"))
    starts = days.select("dominant_label", F.lit(0).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("gone")).distinct()
    days = days.union(starts).groupBy("dominant_label", "day").agg(F.sum("n").alias("n"), F.sum("gone").alias("n_withdrew"))

    by_label = Window.partitionBy("dominant_label")
    days = days.withColumn("n_enrolled", F.sum("n").over(by_label.orderBy(F.desc("day"))))
    left = F.product(1.0 - F.col("n_withdrew") / F.col("n_enrolled")).over(by_label.orderBy("day"))
    return days.withColumn("stay_pct", round_half_even(100.0 * left, digits)).where("day = 0 or n_withdrew > 0").select(
        "dominant_label", "day", "n_enrolled", "n_withdrew", "stay_pct"
    )
