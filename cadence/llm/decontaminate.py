"""Search for benchmark passages in training documents by winnowed fingerprints.

A passage counts as copied when a document holds ``window`` consecutive words
of an item (all its words, if the item is shorter). Hashing every word run of
every document against the benchmark would be dear, so documents are winnowed
first: of each stretch of consecutive k-gram hashes only the smallest is kept.
Two texts that share ``k + stretch - 1`` words always keep a common hash, so
with that sum equal to the wanted length no shared passage is missed. Only
documents with a common hash are read again, where the hits are extended to
exact windows and the covered words are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import hold, pack, quoted, same_row, unpack

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[0-9a-zA-Z\x{80}-\x{10FFFF}]+"


def _word_hashes(text: Column) -> Column:
    """Hashes of the words, with only A to Z lowered (``lower`` does just that in pure ASCII)."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    words = F.filter(F.split(lowered, NOT_WORD, -1), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _runs(hashes: Column, k: int) -> Column:
    """The hash of each run of ``k`` words; null if there are fewer."""
    if k == 1:
        return F.when(F.size(hashes) >= 1, hashes)
    return F.when(
        F.size(hashes) >= k,
        F.transform(
            F.sequence(F.lit(0), F.size(hashes) - k),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(k)]),
        ),
    )


def fingerprints(hashes: Column, length: int) -> Column:
    """Winnowed hashes that two texts have in common if they share ``length`` words in a row."""
    k = length // 2 + 1
    stretch = length - k + 1

    def smallest(grams: Column) -> Column:
        at = F.sequence(F.lit(1), F.size(grams) - (stretch - 1))
        return F.array_distinct(F.transform(at, lambda i: F.array_min(F.slice(grams, i, stretch))))

    return F.when(F.size(hashes) >= length, hold(_runs(hashes, k), smallest))


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` plus the words that benchmark items cover and the items found.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of an item
    window), ``items`` (their ids as strings, sorted) and ``contaminated``
    (at least a twentieth of the words are hit). Words are runs of digits,
    letters and non-ASCII characters, with A to Z lowered. Defined cases:

    * null and wordless texts have 0 words and no hits; such items match nothing;
    * items with equal texts are all reported; null item ids are left out;
    * rows equal in id and text get the same result, also with a null id;
    * input columns named like the new ones are replaced.
    """
    items = benchmark.select(
        F.col(quoted(item_id_col)).cast("string").alias("item"), _word_hashes(F.col(quoted(item_text_col))).alias("w")
    ).where("item is not null and size(w) > 0")
    items = items.withColumn("length", F.least(F.size("w"), F.lit(window)))
    # At most ``window`` different lengths, whatever the size of the benchmark.
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    base = pack(docs, id=id_col, text=text_col).withColumn("text_hash", F.xxhash64("text"))

    def by_length(hashes: Column, make) -> Column:
        """(length, hash, position in its list) of the hashes for each wanted length."""

        def tagged(n: int) -> Column:
            found = F.coalesce(make(hashes, n), F.array().cast("array<bigint>"))
            return F.transform(found, lambda h, i: F.struct(F.lit(n).alias("length"), h.alias("h"), i.alias("at")))

        return F.concat(*[tagged(n) for n in lengths])

    def at_length(make) -> Column:
        """The hashes of an item for its own length."""
        out = F.lit(None).cast("array<bigint>")
        for n in lengths:
            out = F.when(F.col("length") == n, make(F.col("w"), n)).otherwise(out)
        return out

    if not lengths:
        empty = F.array().cast("array<string>")
        counted = base.select("row", _n_words(F.col("text")).alias("n"), F.lit(0).alias("hit"), empty.alias("found"))
        return _report(counted)

    marks = items.select("length", F.explode(at_length(fingerprints)).alias("h")).distinct()
    suspects = (
        base.select("id", "text_hash", F.inline(hold(_word_hashes(F.col("text")), lambda w: by_length(w, fingerprints))))
        .join(marks, ["length", "h"], "left_semi")
        .select("id", "text_hash")
        .distinct()
    )
    # Items that share a window travel as one list, so a popular passage does
    # not multiply the hits.
    windows = (
        items.select("item", "length", F.explode(at_length(_runs)).alias("h"))
        .groupBy("length", "h")
        .agg(F.sort_array(F.collect_set("item")).alias("found"))
    )

    again = base.select("id", "text_hash", "text")
    hits = (
        again.join(suspects, same_row(again, suspects), "left_semi")
        .select("id", "text_hash", F.inline(hold(_word_hashes(F.col("text")), lambda w: by_length(w, _runs))))
        .join(windows, ["length", "h"])
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("at", "length")).alias("places"), F.collect_set("found").alias("found"))
    )
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1)))
    hits = hits.select(
        "id",
        "text_hash",
        F.size(F.array_distinct(covered)).alias("hit"),
        F.sort_array(F.array_distinct(F.flatten("found"))).alias("found"),
    )
    counted = base.select("row", "id", "text_hash", _n_words(F.col("text")).alias("n"))
    return _report(counted.join(hits, same_row(counted, hits), "left").select("row", "n", "hit", "found"))


def _n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def _report(counted: DataFrame) -> DataFrame:
    n, hit = F.col("n").cast("long"), F.coalesce("hit", F.lit(0)).cast("long")
    return unpack(
        counted,
        n_words=n,
        n_hit=hit,
        items=F.coalesce("found", F.array().cast("array<string>")),
        contaminated=(hit > 0) & (20 * hit >= n),
    )
