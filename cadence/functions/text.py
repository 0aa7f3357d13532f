"""Cleaning of free-text flags and codes (grades, pass/fail, truthy flags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadence.config import TRUTHY_VALUES


def strip_all_whitespace(c: Column) -> Column:
    """Remove every whitespace character, tabs included (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"\s+", "")


def trim_whitespace(c: Column) -> Column:
    """Trim leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def pass_flag(c: Column) -> Column:
    """1 when the text, whitespace removed and lower-cased, is 'pass'; null and anything else is 0."""
    return F.coalesce((F.lower(strip_all_whitespace(c)) == F.lit("pass")).cast("int"), F.lit(0))


def truthy_flag(c: Column, truthy=TRUTHY_VALUES) -> Column:
    """True for the trimmed, lower-cased values in ``truthy``; missing or other text is false."""
    return F.coalesce(F.lower(trim_whitespace(c)).isin(list(truthy)), F.lit(False))


def grade_number(c: Column) -> Column:
    """School grade as an integer: 'K' or 'KINDERGARTEN' (any case) is 0, else all digits joined.

    No digits, or a null value, gives null. '7th' is 7, 'Gr.3' is 3.
    """
    cleaned = F.upper(trim_whitespace(c))
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(cleaned.isin("K", "KINDERGARTEN"), F.lit(0)).otherwise(digits.try_cast("int"))


def grade_band(number: Column) -> Column:
    """'K-5' for grades 0-5, otherwise '6-12' (missing grades included)."""
    return F.when(number.between(0, 5), F.lit("K-5")).otherwise(F.lit("6-12"))


def school_stage(number: Column) -> Column:
    """'K-5' for 0-5, '6-8' for 6-8, otherwise 'High' (missing included)."""
    return (
        F.when(number.between(0, 5), F.lit("K-5"))
        .when(number.between(6, 8), F.lit("6-8"))
        .otherwise(F.lit("High"))
    )
