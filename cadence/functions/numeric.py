"""Numeric column helpers: NumPy-compatible rounding, safe ratios, cosine, names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double half-to-even on its binary value, as NumPy does.

    ``bround`` rounds the decimal text (``bround(1.015, 2)`` is 1.02 while the
    double 1.015 lies below the midpoint), so scale and use ``rint`` instead.
    Adding 0.0 turns a -0.0 result into 0.0.
    """
    m = float(10**digits)
    return F.rint(c.cast("double") * F.lit(m)) / F.lit(m) + F.lit(0.0)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when den is 0 or null (never raises under ANSI mode)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, treating a zero denominator as 1 (so the result is 0 when num is 0)."""
    d = den.cast("double")
    return num.cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two equal-length double arrays; null if either norm is 0 or either is null."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, v: acc + v * v))
    den = na * nb
    return F.when(den > 0, dot / den)


def cluster_name(label: Column, names: Mapping[int, str], prefix: str = "Cluster ") -> Column:
    """Readable name of a pattern id, falling back to ``prefix`` + id for unnamed ids."""
    if names:
        lookup = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(int(k)), F.lit(v))])
        found = F.try_element_at(lookup, label.cast("int"))
    else:
        found = F.lit(None).cast("string")
    return F.coalesce(found, F.concat(F.lit(prefix), label.cast("string")))
