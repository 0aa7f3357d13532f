"""How study rhythm, kind of work, contacts and pauses go with grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import DEFAULT_ROLES, LogRoles
from cadence.functions import event_date, round_half_even
from cadence.operators.features import clean_events

SIGNALS = ("start_spread", "live_balance", "contacts", "longest_gap")
LIVE_ACTION = "Synchronous_Join"
OWN_ACTIONS = ("Content_Study", "Assignment_Submit")


def study_signals(events: DataFrame, contacts: DataFrame, roles: LogRoles = DEFAULT_ROLES) -> DataFrame:
    """The four ``SIGNALS`` per entity.

    Events are first reduced to one row per entity and day, so the window that
    measures pauses holds at most one row per calendar day.
    """
    when, action = F.col(roles.time), F.col(roles.action)
    days = (
        clean_events(events, roles)
        .groupBy(roles.entity, event_date(when).alias("day"))
        .agg(
            F.min(F.hour(when) * 60 + F.minute(when)).alias("start"),
            F.count_if(action == LIVE_ACTION).alias("live"),
            F.count_if(action.isin(*OWN_ACTIONS)).alias("own"),
        )
    )
    before = F.lag("day").over(Window.partitionBy(roles.entity).orderBy("day"))
    per = days.withColumn("gap", F.datediff("day", before)).groupBy(roles.entity).agg(
        F.stddev_pop("start").alias("start_spread"),
        F.try_divide(F.least(F.sum("live"), F.sum("own")), F.greatest(F.sum("live"), F.sum("own"))).alias("live_balance"),
        F.max("gap").alias("longest_gap"),
    )
    met = contacts.groupBy(roles.entity).agg(F.count(F.lit(1)).alias("contacts"))
    return per.join(met, roles.entity, "left").fillna(0, ["contacts"]).select(roles.entity, *SIGNALS)


def correlation_with(df: DataFrame, columns: tuple[str, ...], target: str, digits: int = 6) -> DataFrame:
    """Pearson correlation of each column with ``target`` over the rows that have both; null if either is constant."""

    def one(name: str) -> Column:
        x = F.when(F.col(target).isNotNull(), F.col(name).cast("double"))
        y = F.when(F.col(name).isNotNull(), F.col(target).cast("double"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(name).alias("signal"),
            F.count(x).alias("n_students"),
            F.when(varies, round_half_even(r, digits)).alias("correlation"),
        )

    return df.agg(F.array(*[one(c) for c in columns]).alias("rows")).select(F.inline("rows"))
