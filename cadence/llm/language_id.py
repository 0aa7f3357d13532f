"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams in order of frequency.
A document's own most frequent n-grams are ranked in the same way, and the
language whose ranks are least out of place is chosen.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.bpe import text_slices
from cadence.llm.common import quoted

PROFILE = 300  # n-grams kept per language and per document
UNKNOWN = "und"
BLANK = 1
BITS = np.uint64(21)  # of a code point; three fit into one number


def letters_table() -> np.ndarray:
    """The lower-case letter of every code point, or BLANK for what is no letter."""
    table = np.full(0x110000, BLANK, np.uint64)
    for c in range(0x110000):
        x = chr(c)
        if x.isalpha():
            low = x.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def ngrams(texts: list[str], table: np.ndarray) -> list[np.ndarray]:
    """Codes of the 1- to 3-grams of each text.

    Words are runs of letters with a blank on either side. An n-gram may begin
    or end with a blank but has none inside, so none reaches into another text.
    """
    raw = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    c = table[raw]
    keep = np.ones(len(c), bool)
    keep[1:] = (c[1:] != BLANK) | (c[:-1] != BLANK)
    starts = np.concatenate(([0], np.cumsum(keep)))[starts]
    c = c[keep]
    two = (c[:-1] << BITS) | c[1:]
    three = (two[:-1] << BITS) | c[2:]
    kinds = []
    for codes, wanted in ((c, c != BLANK), (two, c[:-1] + c[1:] != 2 * BLANK), (three, c[1:-1] != BLANK)):
        before = np.concatenate(([0], np.cumsum(wanted)))
        kinds.append((codes[wanted], before[np.minimum(starts, len(codes))]))
    return [np.concatenate([codes[at[n] : at[n + 1]] for codes, at in kinds]) for n in range(len(texts))]


def ranked(codes: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first; ties by code."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    counts = np.diff(np.append(first, len(codes)))
    return codes[first[np.argsort(-counts, kind="stable")[:PROFILE]]]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[first], np.add.reduceat(counts, first)


def language_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, place, ngram): the most frequent n-grams of each language, counted over all ``docs``.

    Rows with a null language, a null text or no letter teach nothing. The
    result has at most ``PROFILE`` rows per distinct language.
    """
    own = docs.select(F.col(quoted(lang_col)).cast("string").alias("lang"), F.col(quoted(text_col)).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_table()
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for part, texts in text_slices(batches, "text"):
            by_lang = defaultdict(list)
            for lang, codes in zip(part.column("lang").to_pylist(), ngrams(texts, table)):
                if len(codes):
                    by_lang[lang].append(codes)
            for lang, found in by_lang.items():
                seen[lang].append(np.unique(np.concatenate(found), return_counts=True))
                if len(seen[lang]) > 20:
                    seen[lang] = [_merged(seen[lang])]
        for lang, found in seen.items():
            codes, counts = _merged(found)
            columns = [pa.array([lang] * len(codes)), pa.array(codes.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "ngram", "n"])

    counts = own.where("lang is not null and text is not null").mapInArrow(count, "lang string, ngram long, n long")
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    totals = counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    return totals.select("lang", (place - 1).alias("place"), "ngram").where(F.col("place") < PROFILE)


def identify_language(docs: DataFrame, profiles: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (1: all ranks in place, 0: none of the n-grams known).

    The distance of a document to a language is the sum over the document's
    n-grams of how far their ranks differ, with ``PROFILE`` for an n-gram the
    language lacks; the first language by name wins ties. Null texts, texts
    without a letter and all texts when there are no profiles get ``und`` and
    0. Columns with the new names are replaced.
    """
    known = profiles.collect()  # PROFILE rows per language
    langs = sorted({r["lang"] for r in known})
    codes = np.array(sorted({r["ngram"] for r in known}), np.int64)
    places = np.full((len(codes) + 1, len(langs)), -1, np.int32)
    column = {lang: n for n, lang in enumerate(langs)}
    for r in known:
        places[np.searchsorted(codes, r["ngram"]), column[r["lang"]]] = r["place"]
    shared = docs.sparkSession.sparkContext.broadcast((langs, codes, places))

    new = ("lang_pred", "score")
    kept = [c for c in docs.columns if c.lower() not in new]
    carried = docs.select(*[F.col(quoted(c)) for c in kept], F.col(quoted(text_col)).alias("text to identify"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, codes, places = shared.value
        table = letters_table()
        for part, texts in text_slices(batches, "text to identify"):
            names, scores = [], []
            for found in ngrams(texts, table):
                if not len(found) or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = ranked(found).view(np.int64)
                at = np.searchsorted(codes, own)
                at[(at == len(codes)) | (codes[np.minimum(at, len(codes) - 1)] != own)] = len(codes)
                theirs = places[at]
                apart = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
                best = int(apart.argmin())
                names.append(langs[best])
                scores.append(1 - float(apart[best]) / (PROFILE * len(own)))
            columns = [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*kept, *new])

    schema = T.StructType(
        [*[carried.schema[c] for c in kept], T.StructField(new[0], T.StringType()), T.StructField(new[1], T.DoubleType())]
    )
    return carried.mapInArrow(predict, schema)
