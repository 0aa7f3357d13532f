"""Personal data in texts: strict patterns, and looser candidates judged by boosted trees.

Strict patterns with checks (digit counts, Luhn sum, address parts) give the
base spans, which always stand. High-recall generators propose further spans of
any shape that such data takes, keys and access tokens included. Gradient-boosted
trees score each proposal by its form and its surroundings, and those above a
threshold calibrated to a wanted precision are added.

The trees learn from labelled examples. By default these are made from lists of
forms and phrases (``EXAMPLES``), so a document gets the same spans in a table of
any size; pass examples of your own to ``fit_judge`` to adapt them.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.llm.common import hold, pack, same_row, unpack
from cadence.sources.storage import stage

KINDS = ("email", "ip", "card", "phone")
# The quantifiers never give characters back, and a match starts only where a
# run of its characters starts, so long runs without a match stay linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"""(?<![^\s@"'<>(),;:])[^\s@"'<>(),;:]++(?:@|\s?[(\[]at[)\]]\s?)[^\s@"'<>(),;]++""",
    "number": r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "key": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,40}[0-9])(?=[0-9_+/-]{0,40}[A-Za-z])[A-Za-z0-9_+/-]{16,}+",
}
# Made-up examples to learn from. In a form, 0 stands for any digit, x for a small hexadecimal one,
# Q for any letter or digit, w for a small letter and C for the check digit that makes the Luhn sum right.
EXAMPLES = {
    1: [
        "(000) 000-0000", "000-000-0000", "000 000 0000", "0000 000000", "000/0000000", "00 00 00 00 00", "0 0000 000000",
        "0000.0000.0000.000C", "0000/0000/0000/000C", "00000.000000.0000C", "wwwww (at) wwwwwww.www", "wwww[at]wwwwww.ww",
        "w.wwwwww (at) wwww.wwwww.ww", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx", "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "QQQQQQQQQQQQQQQQQQQQQQQQ", "ww_wwww_QQQQQQQQQQQQQQQQQQQQ", "QQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQQ",
    ],
    0: [
        "00000000", "000000000", "0000000000000", "0000 0000", "0000-0000", "000.000.000", "978-0-00-000000-0", "0.0000000",
        "00000/00000", "00.000.000", "00000000.00", "0000-00-00-00", "wwwww(at)wwwwww", "wwww[at]www",
        "wwwwwwww-wwwwwww-wwwwww-00", "wwwwwwwwwwww0000wwwwwww", "www_00000000_000000", "wwwwwwww/wwwwww/wwwww0", "wwwwwwwwwwwwwwwwww0",
    ],
}
PHRASES = {
    1: ["phone: ", "call me at ", "Tel. ", "write to ", "contact ", "card ", 'token = "', "api_key=", "password: "],
    0: ["order no. ", "measured ", "in total ", "ISBN ", "chapter ", "see file ", "of the year ", "worth "],
    None: ["the ", "and then ", "de la ", "und das ", ". ", "", "| "],
}
# What a text must contain for a pattern to match; a search for it is cheap.
NEEDS = {"email": "@", "phone": "+"}
NEARBY = 24  # characters of context on either side
CUES = {
    "secret": r"(?i)token|key|secret|passw",
    "mail": r"(?i)mail|contact|kontakt|address|write",
    "phone": r"(?i)phone|tel|call|fax|mobil",
    "pay": r"(?i)card|pay|visa",
    "host": r"(?i)server|host|\bip\b|version",
}


def _features() -> dict[str, Column]:
    """Form and surroundings of a proposal."""

    def count(pattern: str) -> Column:
        return F.regexp_count("found", F.lit(pattern))

    digits = F.regexp_replace("found", "[^0-9]", "")
    groups = F.filter(F.split("found", "[^0-9]+"), lambda x: x != "")
    return {
        "address": (F.col("kind") == "address").cast("int"),
        "key": (F.col("kind") == "key").cast("int"),
        "length": F.length("found"),
        "digits": count("[0-9]"),
        "groups": F.size(groups),
        "first_group": F.length(F.get(groups, F.lit(0))),
        "longest_group": F.array_max(F.transform(groups, F.length)),
        "points": count("[.]"),
        "dashes": count("-"),
        "slashes": count("/"),
        "blanks": count(" "),
        "bracket": count(r"[(\[]"),
        "host_parts": F.when(F.col("kind") == "address", count(r"\.[A-Za-z]{2,}")),
        "changes": count("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "words": count("[a-z]{5,}"),
        "luhn": F.when(F.length(digits).between(12, 19), _luhn(digits).cast("int")),
        **{f"cue_{name}": F.col("before").rlike(cue).cast("int") for name, cue in CUES.items()},
        "digits_before": F.regexp_count("before", F.lit("[0-9]")),
        "digits_after": F.regexp_count("after", F.lit("[0-9]")),
        "letters_before": F.regexp_count("before", F.lit("[A-Za-z]")),
        "letters_after": F.regexp_count("after", F.lit("[A-Za-z]")),
        "colon_before": F.col("before").rlike(r":\s*$").cast("int"),
        "blank_before": F.col("before").rlike(r"(^|\s)$").cast("int"),
        "blank_after": F.col("after").rlike(r"^([\s.,;]|$)").cast("int"),
    }


def _luhn(digits: Column) -> Column:
    values = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    doubled = F.transform(
        F.transform(values, lambda x: x.cast("int")),
        lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    """The checks a strict match has to pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", found.rlike(r"^0*(25[0-5]|2[0-4]\d|1?\d?\d)(\.0*(25[0-5]|2[0-4]\d|1?\d?\d)){3}$"))
        .when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(kind == "email")
    )


def _clearly_other(kind: Column, found: Column) -> Column:
    """Whether a proposal without a base span cannot be personal data.

    So are addresses whose host has no dot, dates, decimal numbers and four numbers
    that are no IP address (unless they make a valid card number), and card-length numbers with a wrong check digit.
    """
    digits = F.regexp_replace(found, "[^0-9]", "")
    date = r"^([0-9]{4}([-./])[0-9]{1,2}\2[0-9]{1,2}|[0-9]{1,2}([-./])[0-9]{1,2}\3[0-9]{4})(?![0-9])"
    number = found.rlike(date) | found.rlike(r"^[0-9]+\.[0-9]+(\.[0-9]+\.[0-9]+)?$")
    wrong = F.when(F.length(digits) > 15, ~_luhn(digits)).otherwise(False)
    number = number & ~F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.when(kind == "address", ~found.rlike(r"(@|[)\]]).*[^.]\.[^.]")).otherwise(number | wrong)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """(kind, number, text before, match) for each match, and a last one for the rest of the text."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if kind in NEEDS:
        found = F.when(F.contains(text, F.lit(NEEDS[kind])), found)

    def placed(matches: Column) -> Column:
        def entry(gap: Column, i: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), i.alias("i"), gap.alias("gap"), F.get(matches, i).alias("found"))

        return F.when(F.size(matches) > 0, F.transform(F.split(text, pattern, -1), entry))

    return F.coalesce(hold(found, placed), F.array().cast("array<struct<kind:string,i:int,gap:string,found:string>>"))


def find_spans(docs: DataFrame) -> DataFrame:
    """Strict and loose matches of (id, text_hash, text) rows with their places in code points."""
    patterns = {**STRICT, **LOOSE}
    matches = F.concat(*[_matches(F.col("text"), kind, pattern) for kind, pattern in patterns.items()])
    rows = docs.select("id", "text_hash", F.inline(matches)).select(
        "id",
        "text_hash",
        "kind",
        "i",
        F.length("gap").alias("gap"),
        F.right("gap", F.lit(NEARBY)).alias("before"),
        F.left("gap", F.lit(NEARBY)).alias("after_last"),
        "found",
    )
    by_kind = W.partitionBy("id", "text_hash", "kind").orderBy("i")
    again = F.col("i") == F.lag("i").over(by_kind)  # of a row that is there twice
    rows = rows.withColumn("again", F.coalesce(again, F.lit(False))).where("not again").drop("again")
    end = F.sum(F.col("gap") + F.coalesce(F.length("found"), F.lit(0))).over(by_kind)
    return (
        rows.withColumn("end", end)
        .withColumn("after", F.lead("after_last").over(by_kind))
        .where("found is not null")
        .withColumn("start", F.col("end") - F.length("found"))
        .select("id", "text_hash", "kind", "start", "end", "found", "before", "after")
    )


def _proposals(spans: DataFrame) -> DataFrame:
    """The loose spans that hold no base span and may be personal data, with their features.

    Keys are proposed in any case, as a base span in one is chance.
    """
    base = F.col("kind").isin(*KINDS)
    ordered = W.partitionBy("id", "text_hash").orderBy("start", "end", "kind")
    reach = F.max(F.when(base, F.col("end"))).over(ordered.rowsBetween(W.unboundedPreceding, 0))
    following = F.min(F.when(base, F.col("start"))).over(ordered.rowsBetween(0, W.unboundedFollowing))
    inside = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    rows = spans.withColumn("inside", inside & (F.col("kind") != "key")).where(~base & ~F.col("inside"))
    digits = F.regexp_count("found", F.lit("[0-9]"))
    rows = rows.where((F.col("kind") != "number") | digits.between(7, 19))
    rows = rows.where((F.col("kind") == "key") | ~_clearly_other(F.col("kind"), F.col("found")))
    return rows.select("*", *[F.coalesce(v, F.lit(0)).cast("double").alias(f"f_{n}") for n, v in _features().items()])


class Judge(NamedTuple):
    """Fitted trees, which can be saved and loaded as any Spark model, and the lowest score in percent to accept."""

    model: GBTClassificationModel
    threshold: int


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{n}" for n in _features()], outputCol="features").transform(rows)


def _score() -> Column:
    return F.floor(vector_to_array("probability")[1] * 100).cast("int")


def made_up_examples(spark: SparkSession, each: int = 80) -> DataFrame:
    """(id, text, label): ``each`` texts for every form of ``EXAMPLES``, with one made-up value each."""
    forms = [(label, form) for label, listed in EXAMPLES.items() for form in listed]
    table = F.array(*[F.struct(F.lit(label).alias("label"), F.lit(form).alias("form")) for label, form in forms])
    h = lambda *key: F.pmod(F.xxhash64("id", *[F.lit(k) if isinstance(k, (int, str)) else k for k in key]), F.lit(1 << 40))
    sets = {"0": "0123456789", "x": "0123456789abcdef", "w": "abcdefghijklmnopqrstuvwxyz"}
    sets["Q"] = sets["0"] + sets["w"] + sets["w"].upper()

    def fill(c: Column, i: Column) -> Column:
        out = c
        for mark, chars in sets.items():
            out = F.when(c == mark, F.substring(F.lit(chars), (h(i) % len(chars)).cast("int") + 1, F.lit(1))).otherwise(out)
        return out

    def phrase(label: int | None, salt: str) -> Column:
        listed = F.array(*[F.lit(x) for x in PHRASES[label]])
        return F.get(listed, (h(salt) % len(PHRASES[label])).cast("int"))

    rows = spark.range(len(forms) * each).withColumn("example", F.get(table, (F.col("id") % len(forms)).cast("int")))
    rows = rows.select("id", "example.label", F.array_join(F.transform(F.split("example.form", ""), fill), "").alias("value"))
    fits = F.filter(
        F.array(*[F.lit(str(d)) for d in range(10)]),
        lambda d: _luhn(F.regexp_replace(F.replace("value", F.lit("C"), d), "[^0-9]", "")),
    )
    card = F.col("value").rlike("^[0-9./]+C$")
    rows = rows.withColumn("value", F.when(card, F.replace("value", F.lit("C"), fits[0])).otherwise(F.col("value")))
    cue = F.when(h("cue") % 2 == 0, phrase(None, "p")).when(F.col("label") == 1, phrase(1, "p")).otherwise(phrase(0, "p"))
    after = F.get(F.array(*[F.lit(x) for x in (" ", ". ", '" ', ", ", "")]), (h("after") % 5).cast("int"))
    return rows.select("id", "label", F.concat(phrase(None, "first"), cue, "value", after, phrase(None, "last")).alias("text"))


def fit_judge(examples: DataFrame, sample: int = 20_000, precision: float = 0.95) -> Judge:
    """Trees and a threshold learnt from ``examples`` (id, text, label).

    Every proposal in a text takes the text's ``label``: 1 for personal data, 0 for
    anything else. At most about ``sample`` proposals are used, drawn by hash. A
    quarter of them is held out to find the scores above which at least
    ``precision`` of the proposals are personal data; if there are none, nothing passes.
    """
    texts = examples.withColumn("text_hash", F.xxhash64("text"))
    found = _proposals(_checked_spans(texts)).join(texts.select("id", "text_hash", "label").distinct(), ["id", "text_hash"])
    found = stage(found.select("id", "start", "label", *[f"f_{n}" for n in _features()]), "proposals")
    draw = F.pmod(F.xxhash64("id", "start"), F.lit(1_000_000))
    share = min(1.0, sample / max(found.count(), 1))
    chosen = stage(_vectors(found.where(draw < int(1_000_000 * share)).withColumn("draw", draw).coalesce(1)), "examples")
    trees = GBTClassifier(maxIter=20, maxDepth=5, minInstancesPerNode=5, seed=1, cacheNodeIds=False)
    model = trees.fit(chosen.where("draw % 4 != 0"))
    scored = model.transform(chosen.where("draw % 4 = 0")).select(_score().alias("bin"), "label")
    above = W.orderBy(F.desc("bin"))
    bins = scored.groupBy("bin").agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("n"))  # at most 101 rows
    right = F.sum("hits").over(above) / F.sum("n").over(above)
    good = right >= precision
    limits = bins.withColumn("good", good).agg(F.min(F.when(F.col("good"), F.col("bin"))), F.max(F.when(~F.col("good"), F.col("bin"))))
    lowest, below = limits.first()
    # Half-way to the scores that are not precise enough, but at least even odds.
    return Judge(model, 101 if lowest is None else max(50, (lowest + min(lowest, below or 0)) // 2))


@cache
def default_judge(spark: SparkSession) -> Judge:
    """The judge of the made-up examples, fitted once per session."""
    return fit_judge(made_up_examples(spark))


def added_spans(spans: DataFrame, judge: Judge) -> DataFrame:
    """The proposals that ``judge`` takes for personal data."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    card = F.when(F.length(digits) >= 12, _luhn(digits)).otherwise(False)
    kind = F.when(F.col("kind") == "address", "email").when(F.col("kind") == "key", "key").when(card, "card").otherwise("phone")
    scored = judge.model.transform(_vectors(_proposals(spans))).where(_score() >= judge.threshold)
    return scored.select("id", "text_hash", kind.alias("kind"), "start", "end")


def _checked_spans(base: DataFrame) -> DataFrame:
    """Loose matches, and the strict ones that pass their checks."""
    strict = F.col("kind").isin(*KINDS)
    return stage(find_spans(base).where(~strict | _valid(F.col("kind"), F.col("found"))), "spans")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", judge: Judge | None = None
) -> DataFrame:
    """``docs`` plus ``base_spans`` and ``spans``, arrays of (start, kind, end) in order of start.

    Places count code points, and ends are exclusive. Spans of one start are in
    the order of ``KINDS``, with keys last. A null or empty text has no spans; rows equal in id
    and text get the same spans, also with a null id. Columns with the new
    names are replaced. ``judge`` comes from ``fit_judge``, by default that of the made-up examples.
    """
    base = pack(docs, id=id_col, text=text_col).withColumn("text_hash", F.xxhash64("text"))
    strict = F.col("kind").isin(*KINDS)
    spans = _checked_spans(base)
    columns = ["id", "text_hash", "kind", "start", "end"]
    every = spans.where(strict).select(*columns, F.lit(True).alias("base"))
    every = every.union(added_spans(spans, judge or default_judge(docs.sparkSession)).select(*columns, F.lit(False)))
    rank = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, "key")]), F.col("kind"))
    entry = F.struct("start", rank.alias("rank"), "end", "kind", "base")
    by_doc = every.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(entry)).alias("all"))
    none = F.array().cast("array<struct<start:bigint,kind:string,end:bigint>>")

    def plain(spans: Column) -> Column:
        kept = F.transform(
            spans, lambda s: F.struct(s["start"].cast("long").alias("start"), s["kind"].alias("kind"), s["end"].cast("long").alias("end"))
        )
        return F.coalesce(kept, none)

    own = base.select("row", "id", "text_hash")
    joined = own.join(by_doc, same_row(own, by_doc), "left")
    return unpack(joined, base_spans=plain(F.filter("all", lambda s: s["base"])), spans=plain(F.col("all")))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        out = F.concat(done["out"], gap, F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(out.alias("out"), s["end"].alias("at")))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.aggregate(spans, start, step, finish)
