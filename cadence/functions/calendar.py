"""Date and time-of-day column expressions (all native, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.config import DAY_PART_OTHER, DAY_PARTS, NIGHT_BIN, TIME_BINS


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp.

    Goes through ``to_date`` rather than ``date_trunc`` so that a zoneless
    timestamp never picks up the session time zone.
    """
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def week_start(ts: Column | str) -> Column:
    """Monday on or before the event's date."""
    return F.trunc(event_date(ts), "week")


def hour_of(ts: Column | str) -> Column:
    return F.hour(F.col(ts) if isinstance(ts, str) else ts)


def time_bin(hour: Column, bins=TIME_BINS, other: str = NIGHT_BIN) -> Column:
    """Four-bin time of day from an hour: Morning 6-11, Afternoon 12-17, Evening 18-21, else Night."""
    expr = None
    for name, lo, hi in bins:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(other))


def day_part(hour: Column) -> Column:
    """Three-bin day part of the platform: Morning 5-11, Afternoon 12-16, else Evening; null stays null."""
    return F.when(hour.isNull(), F.lit(None).cast("string")).otherwise(
        time_bin(hour, DAY_PARTS, DAY_PART_OTHER)
    )


def weekday_bit(date: Column) -> Column:
    """One bit per weekday (0 = Monday) so distinct days in a week can be OR-ed and counted."""
    return F.call_function("shiftleft", F.lit(1), F.weekday(date))
