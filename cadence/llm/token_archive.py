"""Token archive with directly addressable codes.

An archive is a Parquet dataset of segments, each holding the tokens of some
whole documents in id order. Token ids are split into chunks of eight bits. The
first level has the low chunk of every token and a bitmap of the tokens that go
on; the next level has the next chunk of just those, and so on. A directory of
running bit counts gives a token's place on the next level, so any single token
is read by a few look-ups, without decoding its block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm.bpe import shared_encoder, text_slices
from cadence.llm.common import quoted

BLOCK = 512  # bits per entry of the rank directory
SEGMENT_TOKENS = 4_000_000


class Codes:
    """An immutable sequence of token ids in directly addressable form."""

    def __init__(self, chunks: list[bytes], marks: list[bytes], ranks: list[bytes]) -> None:
        self.chunks = [np.frombuffer(x, np.uint8) for x in chunks]
        self.marks = [np.frombuffer(x, np.uint8) for x in marks]
        self.ranks = [np.frombuffer(x, "<i8") for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Chunks, continuation bitmaps and rank directories by level."""
        chunks, marks, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
            more = rest > 0xFF
            bits = np.packbits(np.append(more, np.zeros(-len(more) % BLOCK, bool)), bitorder="little")
            counts = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64)
            marks.append(bits.tobytes())
            ranks.append((np.cumsum(counts) - counts).astype("<i8").tobytes())
            rest = rest[more] >> 8
            if not len(rest):
                return chunks, marks, ranks

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given places, in any order."""
        out, live, at = np.zeros(len(at), np.uint32), np.arange(len(at)), np.asarray(at, np.int64)
        for level, chunk in enumerate(self.chunks):
            out[live] |= chunk[at].astype(np.uint32) << np.uint32(8 * level)
            bits = self.marks[level]
            goes_on = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            live, at = live[goes_on], at[goes_on]
            if not len(at):
                break
            block = bits.reshape(-1, BLOCK // 8)[at // BLOCK]
            inside = at % BLOCK
            below = np.clip(inside[:, None] - 8 * np.arange(BLOCK // 8), 0, 8)
            at = self.ranks[level][at // BLOCK] + np.bitwise_count(block & ((1 << below) - 1).astype(np.uint8)).sum(axis=1, dtype=np.int64)
        return out

    def all(self) -> np.ndarray:
        """Every token in order."""
        out = np.zeros(0, np.uint32)
        for chunk, bits in zip(self.chunks[::-1], self.marks[::-1]):
            more = np.unpackbits(bits, count=len(chunk), bitorder="little").astype(bool)
            level = chunk.astype(np.uint32)
            level[more] |= out << np.uint32(8)
            out = level
        return out


def write_archive(
    docs: DataFrame, spec: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, append ``end_id`` to each document and write all tokens in id order.

    A null text has only its end token; null ids come first and rows with equal
    ids follow one another in the order of a hash of their text.
    """
    own = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    ordered = own.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    shared = docs.sparkSession.sparkContext.broadcast(spec)  # one tokenizer file of a few MB
    id_type = own.schema["id"].dataType
    names = ["segment", "ids", "ends", "chunks", "marks", "ranks"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value, True)
        part, done = TaskContext.get().partitionId(), 0
        keys, tokens, size = [], [], 0
        end = np.array([end_id], np.uint32)

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
            own_ids = pa.concat_arrays(keys)
            lists = [pa.array([x]) for x in Codes.pack(np.concatenate(tokens))]
            columns = [
                pa.array([(part << 32) + done], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(own_ids)], pa.int32()), own_ids),
                pa.array([ends], pa.list_(pa.int64())),
                *lists,
            ]
            return pa.RecordBatch.from_arrays(columns, names)

        for rows, texts in text_slices(batches, "text"):
            keys.append(rows.column("id"))
            found = [np.append(ids, end) for ids in encoder.encode(texts)]
            tokens += found
            size += sum(map(len, found))
            if size >= SEGMENT_TOKENS:
                yield segment()
                keys, tokens, size, done = [], [], 0, done + 1
        if tokens:
            yield segment()

    lists = T.ArrayType(T.BinaryType())
    types = [T.LongType(), T.ArrayType(id_type), T.ArrayType(T.LongType()), lists, lists, lists]
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(names, types)])
    ordered.mapInArrow(run, schema).write.parquet(path)


def directory(spark: SparkSession, path: str) -> DataFrame:
    """(segment, start): the tokens before each segment. One row per few million tokens."""
    sizes = spark.read.parquet(path).select(
        "segment", F.get("ids", F.lit(0)).alias("first"), F.element_at("ends", -1).alias("n")
    )
    before = W.orderBy("first", "segment").rowsBetween(W.unboundedPreceding, -1)
    return sizes.select("segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def map_documents(spark: SparkSession, path: str, fields: list[T.StructField], make) -> DataFrame:
    """(id, start, n_tokens) of every archived document plus columns ``make(list of token arrays)``."""
    archive = spark.read.parquet(path)
    id_type = archive.schema["ids"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1)
                tokens = Codes(*[row.column(c)[0].as_py() for c in ("chunks", "marks", "ranks")]).all()
                ends = row.column("ends").flatten().to_numpy()
                starts = np.concatenate(([0], ends[:-1]))
                made = make([tokens[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
                columns = [
                    pa.array(np.full(len(ends), row.column("segment")[0].as_py())),
                    row.column("ids").flatten(),
                    pa.array(starts),
                    pa.array(ends - starts),
                    *made,
                ]
                yield pa.RecordBatch.from_arrays(columns, ["segment", "id", "inside", "n_tokens", *[f.name for f in fields]])

    longs = [T.StructField(c, T.LongType()) for c in ("segment", "inside", "n_tokens")]
    schema = T.StructType([longs[0], T.StructField("id", id_type), *longs[1:], *fields])
    found = archive.select("segment", "ids", "ends", "chunks", "marks", "ranks").mapInArrow(run, schema)
    return found.join(directory(spark, path), "segment").select(
        "id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", *[f.name for f in fields]
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every archived document with its ``token_ids``."""
    field = T.StructField("token_ids", T.ArrayType(T.IntegerType()))
    return map_documents(spark, path, [field], lambda docs: [pa.array([d.astype(np.int32) for d in docs], pa.list_(pa.int32()))])


def tokens_at(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """(place, token) for the wanted ``place`` values, counted from 0 over the whole archive.

    Only the codes of segments that are asked for are read, and only the wanted
    tokens are looked up. Places outside the archive are left out.
    """
    archive = spark.read.parquet(path)
    spans = directory(spark, path).join(archive.select("segment", F.element_at("ends", -1).alias("n")), "segment")
    # A segment is looked up under each stretch of the archive that it touches.
    stretch = F.floor(F.col("place") / SEGMENT_TOKENS)
    last = F.col("start") + F.col("n") - 1
    spans = spans.withColumn(
        "stretch", F.explode(F.sequence(F.floor(F.col("start") / SEGMENT_TOKENS), F.floor(last / SEGMENT_TOKENS)))
    )
    wanted = places.select("place").distinct().withColumn("stretch", stretch).join(spans, "stretch")
    wanted = wanted.where(F.col("place").between(F.col("start"), last))
    # Requests travel in bounded groups, so a segment may serve any number of them.
    groups = wanted.groupBy("segment", "start", (F.col("place") % 256).alias("group")).agg(F.collect_list("place").alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                at = np.array(row["places"], np.int64)
                found = Codes(row["chunks"], row["marks"], row["ranks"])[at - row["start"]]
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found.astype(np.int32))], ["place", "token"])

    codes = archive.select("segment", "chunks", "marks", "ranks")
    return groups.join(codes, "segment").mapInArrow(run, "place long, token int")
