"""Groups of near-duplicate documents by one-permutation MinHash.

1. Each document's shingle set is sketched with one hash function; documents
   with equal sets form one class and go on as one.
2. Classes that agree on a band of the sketch meet in a bucket. A bucket of m
   classes gives m - 1 candidate edges, all from one centre. The centre is
   the class with the most company over all its buckets: in a family of edited
   copies that is the text most of them derive from.
3. Edges are confirmed on the full shingle sets and joined into components.
4. Buckets whose classes are still in different components may hold more links.
   Each class is described by how it differs from the shingles that most texts
   around its centre have. Classes that differ little are linked to the closest
   one, as their similarity follows from the numbers alone. Other pairs are only
   compared if they share enough of their differences, which is tested on the
   rarest ones first; texts that merely follow one template do not.

Equal bands only ever propose an edge. With 32 bands of 5 rows, two sets of
similarity 0.8 share no band about three times in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm import shingles
from cadence.llm.common import pack, quoted, unpack
from cadence.sources.storage import stage

BANDS, ROWS = 32, 5
FILTER_BITS = 1 << 27  # 16 MB
REFERENCES = 8


def _arrays(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _sketch(docs: DataFrame, k: int) -> DataFrame:
    """(id, number of shingles, two hashes of the whole set, band keys) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = shingles.WordHasher()
        for part, data, starts in shingles.chunks(batches, "text"):
            sets = shingles.shingle_sets(*hasher(data, starts), k)
            keys = iter(shingles.sketches([s for s in sets if len(s)], BANDS, ROWS))
            none = np.zeros(0, np.uint64)
            columns = [
                part.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                _longs(np.array([s.sum(dtype=np.uint64) for s in sets])),
                _longs(np.array([shingles.mix(s).sum(dtype=np.uint64) for s in sets])),
                _arrays([next(keys) if len(s) else none for s in sets]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "s1", "s2", "bands"])

    schema = T.StructType(
        [docs.schema["id"]]
        + [T.StructField(c, T.LongType()) for c in ("n", "s1", "s2")]
        + [T.StructField("bands", T.ArrayType(T.LongType()))]
    )
    return docs.select("id", "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = shingles.WordHasher()
        for part, data, starts in shingles.chunks(batches, "text"):
            sets = _arrays(shingles.shingle_sets(*hasher(data, starts), k))
            yield pa.RecordBatch.from_arrays([part.column("node"), sets], ["node", "items"])

    schema = T.StructType([docs.schema["node"], T.StructField("items", T.ArrayType(T.LongType()))])
    return docs.select("node", "text").mapInArrow(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; a root is its component's least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least one, then its smaller neighbours. Each round works
    on at most as many edges as the one before.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = stage(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stage(small.where("a != b").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _joined(roots: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """``roots`` after its components are joined by further ``links`` (a, b)."""
    links = stage(links, name)
    if links.isEmpty():
        return roots
    return stage(connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links)), "roots")


def _possible(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids`` (column node), and perhaps a few others.

    Only a bitmap of the hashed ids travels, so no text is shuffled. It never
    exceeds ``FILTER_BITS``; the more ids it holds, the more others it lets pass.
    """

    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1

    spots = ids.select(
        F.bitmap_bucket_number(place("node")).alias("block"), F.bitmap_bit_position(place("node")).alias("spot")
    )
    # All of a block's rows meet before they are aggregated: partial bitmaps would be larger than the rows.
    blocks = spots.repartition("block").groupBy("block").agg(F.bitmap_construct_agg("spot").alias("bits"))
    spot = F.bitmap_bit_position(place("id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(spot / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(blocks), F.bitmap_bucket_number(place("id")) == F.col("block"))
    return found.where(F.getbit(byte, (spot % 8).cast("int")) == 1).select(*docs.columns)


def _confirmed(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The edges whose full sets are at least ``percent`` similar."""
    pairs = edges.join(sets.select(F.col("node").alias("a"), F.col("items").alias("x")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("items").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    pairs = pairs.select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
    return pairs.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _common(around: DataFrame, sets: DataFrame) -> DataFrame:
    """(centre, common): the shingles that most of up to ``REFERENCES`` classes around a centre have."""
    h = F.xxhash64("node")
    drawn = [F.min(F.when(F.pmod(h, F.lit(REFERENCES)) == k, F.struct(h, "node"))) for k in range(REFERENCES)]
    chosen = around.groupBy("centre").agg(F.array_compact(F.array(*drawn)).alias("chosen"))
    chosen = chosen.select("centre", F.size("chosen").alias("size"), F.explode("chosen.node").alias("node"))
    items = chosen.join(sets, "node").select("centre", "size", F.explode("items").alias("item"))
    often = items.groupBy("centre", "size", "item").agg(F.count(F.lit(1)).alias("times")).where("2 * times > size")
    return often.groupBy("centre").agg(F.collect_list("item").alias("common"))  # less than two sets


def _differences(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each class of a bucket that spans components differs from the text around its centre.

    Columns: centre, node, ``diff`` (shingles that only the class or only the
    common text has), their number, and ``slack``. Two classes whose slacks add
    up to 0 or more are similar enough whatever they share of their differences.
    """
    found = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = found.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    around = stage(found.join(split.select("band"), "band").select("centre", "node").distinct(), "around")
    both = around.join(sets, "node").join(_common(around, sets), "centre", "left")
    common = F.coalesce("common", F.array().cast("array<bigint>"))
    diff = F.concat(F.array_except("items", common), F.array_except(common, "items"))
    both = both.select("centre", "node", F.size("items").alias("n"), diff.alias("diff"))
    both = both.withColumn("n_diff", F.size("diff"))
    slack = (100 - percent) * F.col("n") - (100 + percent) * F.col("n_diff")
    return stage(both.select("centre", "node", "diff", "n_diff", slack.alias("slack")), "differences")


def _hubs(differences: DataFrame) -> DataFrame:
    """(centre, hub, best): the class closest to the common text, and its slack."""
    hubs = differences.groupBy("centre").agg(F.max(F.struct("slack", "node")).alias("h"))
    return hubs.select("centre", F.col("h.node").alias("hub"), F.col("h.slack").alias("best"))


def _unmet(differences: DataFrame, hubs: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs around one centre but in different components that can be ``percent`` similar.

    All classes whose slacks suffice are linked to the hub already. Any other
    pair must share some of its differences, and the first that it shares, from
    rare to frequent, must leave enough of them to follow.
    """
    weight = 2 * (100 + percent)
    able = differences.join(hubs, "centre").withColumn("lack", F.greatest(F.lit(1), -(F.col("slack") + F.col("best"))))
    able = able.where(weight * F.col("n_diff") >= F.col("lack")).join(roots, "node", "left")
    able = able.withColumn("root", F.coalesce("root", "node"))
    rows = able.select("centre", "node", "root", "n_diff", "slack", "lack", F.explode("diff").alias("item"))
    often = rows.groupBy("centre", "item").agg(
        F.count(F.lit(1)).alias("times"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    order = Window.partitionBy("centre", "node").orderBy("times", "item")
    rows = rows.join(often, ["centre", "item"]).withColumn("left", F.col("n_diff") - F.row_number().over(order) + 1)
    rows = rows.where((weight * F.col("left") >= F.col("lack")) & (F.col("low") != F.col("high")))
    rows = stage(rows.select("centre", "item", "node", "root", "slack", "left"), "prefixes")
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(
        b,
        (F.col("a.centre") == F.col("b.centre"))
        & (F.col("a.item") == F.col("b.item"))
        & (F.col("a.root") < F.col("b.root"))
        & (weight * F.least("a.left", "b.left") >= -(F.col("a.slack") + F.col("b.slack"))),
    )
    return _edges(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id) per document.

    Two documents are linked if their sets of ``words``-word shingles are at
    least ``percent`` similar (intersection over union); a component is named
    after its smallest id. Words are separated by ASCII white space, A to Z are
    lowered, and a text with fewer words than a shingle counts as one shingle.
    Defined cases:

    * null, empty and blank texts have 0 shingles and form a component of their own;
    * ids should be unique: rows that share one are taken as one document;
    * rows with a null id are left out of the groups and get a null component.
    """
    own = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    sketch = stage(_sketch(own, words), "sketch")
    classes = (
        sketch.where("n > 0 and id is not null")
        .groupBy("s1", "s2")
        .agg(F.min("id").alias("node"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    banded = classes.select("node", "n", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = stage(banded.join(crowds, "band"), "buckets")
    company = shared.groupBy("node").agg(F.sum("crowd").alias("company"))
    rank = F.struct("company", F.xxhash64("node"), "node", "n")
    centres = shared.join(company, "node").groupBy("band").agg(F.max(rank).alias("c"))
    centres = centres.select("band", F.col("c.node").alias("centre"), F.col("c.n").alias("cn"))
    members = stage(shared.drop("crowd").join(centres, "band"), "members")
    near = 100 * F.least("n", "cn") >= percent * F.greatest("n", "cn")
    stars = members.where(F.col("node") != F.col("centre")).where(near)
    texts = _possible(own, shared.select("node").distinct()).withColumnRenamed("id", "node")
    sets = stage(_full_sets(texts, words), "shingles")
    links = stage(_confirmed(_edges(stars.select(F.col("node").alias("a"), F.col("centre").alias("b"))), sets, percent), "links")
    roots = stage(connected_components(links), "roots")
    differences = _differences(members, roots, sets, percent)
    hubs = _hubs(differences)
    close = differences.join(hubs, "centre").where("slack + best >= 0").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    roots = _joined(roots, close.where("a != b"), "close")
    roots = _joined(roots, _confirmed(_unmet(differences, hubs, roots, percent), sets, percent), "more-links")

    named = classes.select("s1", "s2", "node")
    named = named.join(roots, "node", "left").select("s1", "s2", F.coalesce("root", "node").alias("node"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("node", "id"))
    return sketch.join(named, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; null ids are all kept."""
    groups = near_duplicate_groups(docs, id_col, text_col, words, percent)
    later = groups.where(F.col("component_id") != F.col(quoted(id_col))).select(F.col(quoted(id_col)).alias("other"))
    base = pack(docs, id=id_col)
    return unpack(base.join(later, base["id"] == later["other"], "left_anti"))
