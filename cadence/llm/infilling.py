"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in three at two places that a hash of its id chooses. Sentinels
are inserted at the cuts, and the blocks are put in order by rotation in one byte
array: two neighbours change places when each is reversed and then both
together. The same rotation the other way round restores the text exactly.
"""

from __future__ import annotations

from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.common import add_columns, quoted

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _reverse(text: bytearray, start: int, stop: int) -> None:
    text[start:stop] = text[start:stop][::-1]


def rotate(text: bytearray, start: int, cut: int, stop: int) -> None:
    """Blocks ``start:cut`` and ``cut:stop`` change places."""
    _reverse(text, start, cut)
    _reverse(text, cut, stop)
    _reverse(text, start, stop)


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` cut at two byte offsets, as prefix, suffix, middle or as suffix, prefix, middle."""
    out = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(out, 0 if form == SPM else middle, suffix, len(out))
    return bytes(out)


def put_back(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` has made ``output`` of."""
    if form == PLAIN:
        return output
    out = bytearray(output)
    if form == SPM:  # suffix | prefix, middle
        rotate(out, 0, out.index(PREFIX), len(out))
    else:  # prefix, suffix | middle
        rotate(out, out.index(SUFFIX), out.index(MIDDLE), len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at : at + len(sentinel)]
    return bytes(out)


def _example(text: bytes, key: str, plain: int, spm: int) -> tuple[int, str, int | None, int | None, bytes]:
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)  # of the characters
    n = len(starts)
    h1, h2, h3, h4 = unpack(">4I", sha256(key.encode()).digest()[:16])
    if not n or h3 % 100 >= 100 - plain or PREFIX in text or SUFFIX in text or MIDDLE in text:
        return n, PLAIN, None, None, text
    first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
    form = SPM if h4 % 100 < spm else PSM
    places = [int(starts[c]) if c < n else len(text) for c in (first, second)]
    return n, form, first, second - first, arrange(text, *places, form)


def rearrange(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain: int = 10, spm: int = 20
) -> DataFrame:
    """``docs`` plus ``infill_text``, ``form``, ``n`` and the lengths ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm``, ``spm`` or, for a text left as it is, ``plain``: ``plain``
    percent of all texts, and those that are empty or hold a sentinel. ``spm``
    percent of the others start with their suffix. Cuts and lengths count
    characters, and everything depends on seed, id and text alone. Defined cases:

    * a null text counts as empty, and a null id as an empty one;
    * rows equal in id and text are cut alike;
    * an empty prefix, middle or suffix keeps its sentinel;
    * columns with the new names are replaced.
    """
    text = F.coalesce(F.col(quoted(text_col)), F.lit("")).cast("binary")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")))
    long, string = (T.LongType(), pa.int64()), (T.StringType(), pa.string())
    fields = {"n": long, "form": string, "prefix_chars": long, "middle_chars": long, "infill_text": string}

    def make(texts: list[bytes], keys: list[str]) -> list[pa.Array]:
        made = zip(*[_example(t, k, plain, spm) for t, k in zip(texts, keys)])
        return [pa.array(values).cast(kind) for values, (_, kind) in zip(made, fields.values())]

    return add_columns(docs, [text, key], [(name, kind) for name, (kind, _) in fields.items()], make)


def restore(examples: DataFrame) -> DataFrame:
    """``examples`` plus ``restored_text``, rebuilt from ``infill_text`` and ``form`` alone."""
    inputs = [F.col("infill_text").cast("binary"), F.col("form")]
    field = ("restored_text", T.StringType())
    return add_columns(examples, inputs, [field], lambda texts, forms: [pa.array(map(put_back, texts, forms)).cast(pa.string())])
