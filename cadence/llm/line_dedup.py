"""Removal of lines that repeat an earlier passage of the corpus.

Each run of three consecutive lines is hashed. A window whose hash occurs
anywhere earlier in the corpus (smaller document id, or further up in the same
document) is a repeat, and the lines that repeats cover are removed. Single
common lines are left alone: only a passage of three lines counts as copied, or
a whole text of one or two lines if it has over 50 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import hold, pack, same_row, unpack

SHORT_WORDS = 50  # a text with fewer lines than a window must have more words than this to count as copied


def _places(lines: Column) -> Column:
    """Positions of the lines that hold a word."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"[^ \t-\r]"))


def _windows(text: Column, length: int) -> Column:
    """(ordinal of the first line, hash, second hash, whether it may be cut) of each run of lines with words.

    Runs have ``length`` lines. Shorter ones that can hold over ``SHORT_WORDS``
    words are there to be looked up, and may be cut only if they are the whole text.
    """

    def runs(lines: Column, places: Column) -> Column:
        def line(j: Column) -> Column:
            return F.get(lines, F.get(places, j))

        def of(size: int) -> Column:
            def run(j: Column) -> Column:
                parts = [line(j + k) for k in range(size)]
                cut = F.lit(True)
                if size < length:
                    cut = (F.size(places) == size) & (F.regexp_count(text, F.lit(r"[^ \t-\r]+")) > SHORT_WORDS)
                hashes = F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2")
                return F.struct(j.alias("at"), *hashes, cut.alias("cut"))

            starts = F.sequence(F.lit(0), F.size(places) - size)
            if size < length:  # n words and the gaps between them take at least 2n - 1 bytes
                starts = F.filter(
                    starts, lambda j: sum((F.octet_length(line(j + k)) + 1 for k in range(size)), F.lit(0)) > 2 * SHORT_WORDS + 1
                )
            return F.when(F.size(places) >= size, F.transform(starts, run))

        return F.flatten(F.array_compact(F.array(*[of(size) for size in range(1, length + 1)])))

    return hold(F.split(text, "\n", -1), lambda lines: hold(_places(lines), lambda places: runs(lines, places)))


def _without(text: Column, starts: Column, length: int) -> Column:
    """Lines left when the windows at ``starts`` go; blank lines go with the line above them."""

    def left(lines: Column, places: Column) -> Column:
        covered = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + (length - 1)))))
        covered = F.filter(covered, lambda j: j < F.size(places))  # a short text is one window
        gone = F.flatten(
            F.transform(
                covered,
                lambda j: F.sequence(F.get(places, j), F.coalesce(F.get(places, j + 1), F.size(lines)) - 1),
            )
        )
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i))

    return hold(F.split(text, "\n", -1), lambda lines: hold(_places(lines), lambda places: left(lines, places)))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 3
) -> DataFrame:
    """``docs`` with repeated passages cut out of the text, plus ``n_lines_removed``.

    The earliest copy of every line survives, as a line is removed only where
    a window holding it has occurred before. Lines are compared exactly; blank
    lines do not count and do not break a run. Defined cases:

    * null text stays null;
    * a text of fewer than ``window`` lines with words is one window of its own
      length if it has over ``SHORT_WORDS`` words, and else stays as it is;
    * a document that only repeats others keeps its row with an empty text;
    * null ids come first in the order; rows equal in id and text are one
      document and keep the same lines;
    * an input column named ``n_lines_removed`` is replaced.
    """
    base = pack(docs, id=id_col, text=text_col).withColumn("text_hash", F.xxhash64("text"))
    windows = base.select("id", "text_hash", F.inline(_windows(F.col("text"), window)))
    place = F.struct("id", "text_hash", "at")
    repeated = (
        windows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first"))
        .where("times > 1")
        .drop("times")
    )
    # Starts of one document's repeats: at most as many as it has lines.
    cuts = (
        windows.where("cut")
        .join(repeated, ["h1", "h2"])
        .where(place > F.col("first"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set("at").alias("starts"))
    )
    joined = base.join(cuts, same_row(base, cuts), "left").select("row", base["text"], "starts")
    lines_left = F.when(F.col("starts").isNotNull(), _without(F.col("text"), F.col("starts"), window))
    joined = joined.select("row", "text", lines_left.alias("left"))
    removed = F.when(F.col("left").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1)) - F.size("left"))
    return unpack(
        joined,
        **{
            text_col: F.when(F.col("left").isNull(), F.col("text")).otherwise(F.array_join("left", "\n")),
            "n_lines_removed": removed.cast("long"),
        },
    )
