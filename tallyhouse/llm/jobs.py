"""Runnable corpus jobs: each takes a session and the folder of tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import host_rules, importance, mixing, near_duplicates, packing, personal_data, similar_vectors, toxicity, url_filter, vectors, weak_quality


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures, whether it fails the fixed rules, and the verdict."""
    return host_rules.judge(_table(spark, folder, "documents")).select("row.doc_id", "*").drop("row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words the mix takes of it, in order of first use; unused ones last."""
    planned = mixing.plan(_table(spark, folder, "documents"))
    return (
        planned.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"))
        .orderBy(F.asc_nulls_last("position"), "doc_id")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every tokenized document with a checksum of its ids and its place in a sequence."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, taken apart and judged."""
    return url_filter.judge(_table(spark, folder, "pages"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its identifiers: counts and a digest of the checked kinds, and all spans."""
    found = personal_data.find(_table(spark, folder, "documents"))
    number = lambda k: F.size(F.filter("checked", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "row.doc_id", *(number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.listed(F.col("checked")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates, 85% alike or more, it belongs to."""
    return near_duplicates.find(_table(spark, folder, "documents"), settings=near_duplicates.Similarity(percent=85))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of a fixed quarter of them."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return toxicity.score(documents, toxicity.train(documents, labels.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from heuristics that vote."""
    return weak_quality.score(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return vectors.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links to others of its label and the group they form."""
    return similar_vectors.find(_table(spark, folder, "embeddings"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of them drawn by it."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
