"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once. The ledger holds each document's measurements
and one bit per failed rule, so a policy (a named, versioned set of rules) is a
mask: it can be applied, changed or compared without reading a text again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import hold, pack, unpack

# One bit per rule, in this order. Rules are only ever appended, so that the
# bits of stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "too_many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

# Versioned policies: the rules that reject a document.
POLICIES: dict[str, Sequence[str]] = {
    "base-1": ("too_few_words", "repeated_words"),
    "standard-1": ("too_few_words", "repeated_words", "too_many_symbols", "short_words", "long_words"),
    "strict-1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SPACE = r"[ \t-\r]"
NOT_SPACE = r"[^ \t-\r]"


def _covered(windows: Column, length: int) -> Column:
    """Words inside the windows whose hash occurs more than once.

    Sorting (hash, position) brings equal windows together; the positions that
    have an equal neighbour are then measured as a union of intervals.
    """

    def union(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(length), F.coalesce(F.get(at, k + 1) - p, F.lit(length))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(pairs: Column) -> Column:
        hit = F.filter(
            pairs,
            lambda x, k: F.coalesce(F.get(pairs, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(pairs, k + 1)["h"] == x["h"], F.lit(False)),
        )
        return hold(F.sort_array(F.transform(hit, lambda x: x["at"])), union)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return hold(pairs, repeats)


def _repeat_words(words: Column, length: int = 5) -> Column:
    def run(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(length)])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - length), run)
    counted = hold(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w, length)),
    )
    return F.when(F.size(words) < length, F.lit(0)).otherwise(counted)


def _measures(text: Column) -> Column:
    words = F.filter(F.split(text, SPACE + "+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    by_word = hold(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    by_line = hold(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        by_word.alias("words"),
        by_line.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(rule) for rule in rules)


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus its measurements and ``failed_rules``, a bit per failed rule.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside five-word windows that the text holds twice or more;
    ``n_dup_lines`` the lines with a word that equal an earlier line. A null or
    empty text measures 0 everywhere and fails only ``too_few_words``. Input
    columns with the names of measurements are replaced.
    """
    base = pack(docs, text=text_col)
    measured = base.select("row", _measures(F.coalesce("text", F.lit(""))).alias("m"))
    flat = measured.select("row", "m.words.*", "m.lines.*", "m.n_symbols")
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return unpack(flat, **{m: F.col(m) for m in MEASURES}, failed_rules=bits)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a ledger row passes a policy."""
    failed = F.col("failed_rules") if failed is None else failed
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that only it rejects.

    The ledger is first counted by its bits, so at most two to the number of
    rules rows are left to compare with the rules.
    """
    chosen = mask(POLICIES[policy])
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    bits = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).cast("long").alias("bit"))
            for rule in POLICIES[policy]
        ]
    )
    active = F.col("failed_rules").bitwiseAND(F.lit(chosen).cast("long"))
    return (
        counts.select("n", active.alias("active"), F.inline(bits))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("active").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("active") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )
