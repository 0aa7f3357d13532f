"""Corpus jobs over the tables ``documents``, ``benchmark`` and ``pages`` of a folder."""

from __future__ import annotations

import hashlib
import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm import (
    bpe,
    byte_transducer,
    decontaminate,
    infilling,
    language_id,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_rules,
    shard_slots,
    token_archive,
)
from cadence.sources.storage import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the three-line passages that earlier documents hold."""
    return line_dedup.drop_repeated_lines(table(spark, data_dir, "documents"))


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of the standard policy per document."""
    ledger = quality_rules.quality_ledger(table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"),
        quality_rules.passes("standard-1").alias("kept"),
        "failed_rules",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark items cover, and a digest of the items found."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, written and read back, with a digest of each text."""
    path = scratch_path(spark, "shards")
    shard_slots.write_shards(table(spark, data_dir, "documents"), path, shards=8)
    return shard_slots.read_shards(spark, path).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by two-word shingles and a similarity of 0.8."""
    groups = near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default of the folder in TOKENIZER_DIR."""
    return bpe.load_spec(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded into a token archive and read back, with a checksum of each one's ids."""
    path = scratch_path(spark, "tokens")
    token_archive.write_archive(table(spark, data_dir, "documents"), tokenizer_spec("byte_bpe_50k.json"), path)
    field = T.StructField("ids_crc32", T.LongType())
    found = token_archive.map_documents(
        spark, path, [field], lambda docs: [pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in docs], pa.int64())]
    )
    return found.withColumnRenamed("id", "doc_id")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the decoded text."""

    numbers = [str(n) for n in range(1 << 16)]

    def digests(encoder: bpe.Encoder, ids: list) -> list[pa.Array]:
        decimal = [" ".join(map(numbers.__getitem__, x.tolist())) for x in ids]
        return [
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decimal], pa.string()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in encoder.decode(ids)], pa.string()),
        ]

    fields = [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    spec = tokenizer_spec("word_bpe_49k.json")
    return bpe.map_encoded(docs, spec, False, fields, digests).drop("text")


def bytes_encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as byte-level tokens and back, with digests of the ids and of the decoded text."""

    def digests(encoder: byte_transducer.ByteEncoder, texts: list) -> list[pa.Array]:
        ids = [encoder.encode(t or "") for t in texts]
        return [
            pa.array([len(x) for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(encoder.decode(x.tolist()).encode()).hexdigest() for x in ids], pa.string()),
        ]

    fields = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType())]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = byte_transducer.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_transducer.map_encoder(docs, ranks, "text", fields, digests).drop("text")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for infilling and put back, with digests of both texts."""
    examples = infilling.rearrange(table(spark, data_dir, "documents").select("doc_id", "text"))
    return infilling.restore(examples).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        _sha256(F.col("infill_text")).alias("output_sha256"),
        _sha256(F.col("restored_text")).alias("restored_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside a held-out fifth."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_id.language_profiles(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS], _sha256(written(F.col("base_spans"))).alias("base_sha256"), written(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans")
    )
