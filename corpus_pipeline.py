"""Prepares the documents table for training, stage by stage.

Each stage works on what the one before kept. ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor costs at most
the stage at hand.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.llm import bpe, decontaminate, line_dedup, near_duplicates, quality_rules
from cadence.llm.common import pack, unpack
from cadence.llm.jobs import table, tokenizer_spec
from cadence.sources.storage import stage


def _own(docs: DataFrame) -> DataFrame:
    """Id and text beside the packed row, so that no column of ``docs`` can clash with an operator's."""
    return pack(docs, doc_id="doc_id", text="text")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the standard policy of the quality rules."""
    return unpack(quality_rules.quality_ledger(_own(docs)).where(quality_rules.passes("standard-1")))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those with nothing left go."""
    cut = line_dedup.drop_repeated_lines(_own(docs))
    cut = cut.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(quality_rules.NOT_SPACE))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpack(cut, **new)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by five-word shingles and a similarity of 0.8."""
    return unpack(near_duplicates.drop_near_duplicates(_own(docs)))


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark items cover less than a twentieth."""
    found = decontaminate.contamination(_own(docs), table(spark, sf_dir, "benchmark"))
    return unpack(found.where(~F.col("contaminated")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""

    def make(encoder: bpe.Encoder, ids: list) -> list[pa.Array]:
        return [bpe.id_lists(ids), pa.array(encoder.decode(ids), pa.string())]

    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    own = docs.select("doc_id", "text")
    found = bpe.map_encoded(own, tokenizer_spec("byte_bpe_50k.json"), True, fields, make)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("quality rules", quality),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_copies),
    ("benchmark passages", benchmark_passages),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
