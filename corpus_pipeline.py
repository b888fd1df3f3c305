"""From raw documents to packed training sequences.

``STAGES`` run in order, each on what the one before has kept. ``run`` writes every
stage's result to the cluster's shared folder, so that a failure repeats one stage at most.
Each stage expects the result before it to be written: it first deletes the intermediate tables
of earlier stages, so that these don't pile up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import host_rules, mixing, near_duplicates, packing, personal_data
from tallyhouse.llm.jobs import tokenizer_path
from tallyhouse.llm.shared import reading_order, release, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    release(spark)
    return host_rules.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    release(spark)
    return near_duplicates.keep_one(docs)


def redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    release(spark)
    return personal_data.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks, in training order."""
    release(spark)
    return mixing.mix(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences in training order: a row per piece, with its ids and its place."""
    release(spark)
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), position=reading_order(docs))
    # Sorting by range reads its input twice, and tokens should only be made once.
    return packing.pack(stored(pieces, "pieces"), position="position").drop("position")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("personal data", redaction),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"), lasting=True)
    return docs
