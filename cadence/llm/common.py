"""Helpers shared by the corpus operators.

Every operator works on columns of its own, with the caller's row packed in one
struct beside them. Extra columns of any name therefore travel through
untouched; an output column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack(df: DataFrame, **own: str) -> DataFrame:
    """``df`` as the struct column ``row``, beside copies of chosen columns under new names."""
    row = F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row")
    return df.select(row, *[F.col(quoted(column)).alias(name) for name, column in own.items()])


def unpack(df: DataFrame, **new: Column) -> DataFrame:
    """The packed rows as columns again, with ``new`` columns replacing or following them."""
    fields = df.schema["row"].dataType.names
    by_lower = {name.lower(): name for name in new}
    kept = [
        (new[by_lower[f.lower()]] if f.lower() in by_lower else F.col("row").getField(f)).alias(f) for f in fields
    ]
    present = {f.lower() for f in fields}
    return df.select(*kept, *[value.alias(name) for name, value in new.items() if name.lower() not in present])


def hold(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def same_row(left: DataFrame, right: DataFrame, keys: tuple[str, ...] = ("id", "text_hash")) -> Column:
    """Join condition on row identity; null ids match each other."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def add_columns(
    docs: DataFrame,
    inputs: Sequence[Column],
    fields: Sequence[tuple[str, T.DataType]],
    make: Callable[..., Sequence[pa.Array]],
    slice_rows: int = 500,
) -> DataFrame:
    """``docs`` plus ``fields``, whose values ``make`` finds from lists of the values of ``inputs``.

    Runs on Arrow batches in slices of at most ``slice_rows`` rows. Columns of the new names are replaced.
    """
    names = [name for name, _ in fields]
    new = {name.lower() for name in names}
    kept = [c for c in docs.columns if c.lower() not in new]
    carried = docs.select(*[F.col(quoted(c)) for c in kept], *[x.alias(f"input {n}") for n, x in enumerate(inputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                columns = batch.slice(at, slice_rows).columns
                made = make(*[c.to_pylist() for c in columns[len(kept) :]])
                yield pa.RecordBatch.from_arrays([*columns[: len(kept)], *made], [*kept, *names])

    return carried.mapInArrow(run, T.StructType([*[carried.schema[c] for c in kept], *[T.StructField(*f) for f in fields]]))
