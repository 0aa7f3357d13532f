"""Keyed pseudonyms in place of entity ids."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_SECRET = 16


def pseudonymize(df: DataFrame, secret: bytes, entity: str = "Student_ID", key: str = "Student_Key") -> DataFrame:
    """``df`` with ``entity`` replaced, at its place, by ``key``: the HMAC-SHA256 of the id in hexadecimal.

    Without the secret, keys can neither be undone nor found by trying out ids.
    Equal ids get equal keys in every table and run with the same secret. A null
    id stays null; an empty one is an id like any other. Other columns are left
    as they are, so drop those that name a person.

    The secret travels with the function and not as a literal, because literals
    show in query plans and event logs.
    """
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return df.select(*[pseudonym(entity).alias(key) if c == entity else F.col(c) for c in df.columns])
