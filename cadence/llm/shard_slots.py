"""Shards of near-equal size through a fixed number of virtual slots.

Records are hashed into thousands of slots, the bytes of each slot are summed,
and a small versioned map says which shard holds which slot. Moving load means
editing the map; no record changes its slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadence.llm.common import pack, quoted, unpack

SLOTS = 8192


def slot_of(id_col: str, text_col: str, slots: int = SLOTS) -> Column:
    """Virtual slot of a record, from its id alone; records without one are spread by their text."""
    key = F.when(F.col(quoted(id_col)).isNull(), F.xxhash64(quoted(text_col))).otherwise(F.xxhash64(quoted(id_col)))
    return F.pmod(key, F.lit(slots)).cast("int")


def size_of(text_col: str) -> Column:
    """UTF-8 bytes of the text plus one for its end mark."""
    return F.coalesce(F.octet_length(quoted(text_col)), F.lit(0)).cast("long") + 1


def slot_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of each used slot: at most ``slots`` rows, whatever the corpus."""
    return (
        docs.select(slot_of(id_col, text_col, slots).alias("virtual_slot"), size_of(text_col).alias("size"))
        .groupBy("virtual_slot")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    )


def new_map(sizes: DataFrame, shards: int) -> DataFrame:
    """First version of the slot map: the largest slot goes to the lightest shard, and so on."""
    load = [(0, shard) for shard in range(shards)]
    rows = []
    for slot, size in _by_size(sizes):
        total, shard = heapq.heappop(load)
        rows.append((1, slot, shard))
        heapq.heappush(load, (total + size, shard))
    return _as_map(sizes, rows)


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """Next version of the map for new sizes or more shards, moving few slots.

    Slots leave the fullest shard for the emptiest as long as that lessens
    their difference; all others stay. Slots unknown to the old map and slots
    of shards that no longer exist are placed first, on the lightest shard.
    """
    latest = slot_map.agg(F.max("version")).first()[0] or 0
    old = {r["virtual_slot"]: r["shard"] for r in slot_map.where(F.col("version") == latest).collect()}
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    load = dict.fromkeys(range(shards), 0)
    homeless = []
    for slot, size in _by_size(sizes):
        shard = old.get(slot)
        if shard in held:
            held[shard].append((size, slot))
            load[shard] += size
        else:
            homeless.append((size, slot))
    for size, slot in homeless:
        shard = min(load, key=lambda s: (load[s], s))
        held[shard].append((size, slot))
        load[shard] += size
    while True:
        full, free = max(load, key=lambda s: (load[s], s)), min(load, key=lambda s: (load[s], s))
        fitting = [x for x in held[full] if x[0] < load[full] - load[free]]
        if not fitting:
            break
        size, slot = moved = min(fitting, key=lambda x: (abs(load[full] - load[free] - 2 * x[0]), x[1]))
        held[full].remove(moved)
        held[free].append(moved)
        load[full] -= size
        load[free] += size
    return _as_map(sizes, [(latest + 1, slot, shard) for shard, xs in held.items() for _, slot in xs])


def _by_size(sizes: DataFrame) -> list[tuple[int, int]]:
    found = [(r["virtual_slot"], r["bytes"]) for r in sizes.select("virtual_slot", "bytes").collect()]
    return sorted(found, key=lambda x: (-x[1], x[0]))


def _as_map(like: DataFrame, rows: list[tuple[int, int, int]]) -> DataFrame:
    return like.sparkSession.createDataFrame(rows, "version int, virtual_slot int, shard int")


def assign_shards(
    docs: DataFrame, slot_map: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``docs`` plus ``size``, ``shard`` and ``slot``, the record's place in its shard from 0.

    ``slot_map`` is one version of the map and must know every used slot. The
    places of a shard have no gaps: rows are numbered inside their virtual slot
    (one hash share of the corpus each), and every slot starts where the one
    before it in the shard ends. Rows with a null id take the slot of their text; ties of
    equal ids are ordered by text; null texts have size 1. Input columns named
    like the new ones are replaced.
    """
    own = docs.select(
        F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"),
        F.col(quoted(id_col)).alias("id"),
        slot_of(id_col, text_col, slots).alias("virtual_slot"),
        F.xxhash64(quoted(text_col)).alias("tie"),
        size_of(text_col).alias("size"),
    )
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        slot_sizes(docs, id_col, text_col, slots)
        .join(slot_map.select("virtual_slot", "shard"), "virtual_slot")
        .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    inside = F.row_number().over(W.partitionBy("virtual_slot").orderBy("id", "tie")) - 1
    placed = own.withColumn("inside", inside).join(F.broadcast(starts), "virtual_slot")  # at most ``slots`` rows
    return unpack(
        placed, size=F.col("size"), shard=F.col("shard"), slot=(F.col("start") + F.col("inside")).cast("long")
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> None:
    """Write ``docs`` as one folder of Parquet files per shard, with the slot map beside them."""
    spark = docs.sparkSession
    new_map(slot_sizes(docs, id_col, text_col, slots), shards).coalesce(1).write.parquet(f"{path}/slot_map")
    placed = assign_shards(docs, spark.read.parquet(f"{path}/slot_map"), id_col, text_col, slots)
    placed.write.partitionBy("shard").parquet(f"{path}/shards")
    placed.limit(0).write.parquet(f"{path}/columns")  # without records there is no shard to read them from


def read_shards(spark, path: str) -> DataFrame:
    """All shards written by ``write_shards``; a filter on ``shard`` reads only its folder."""
    return spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(f"{path}/shards")
