"""The operators applied, with production parameters, to the tables of one folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcheck.llm import (
    decontaminate,
    language_id,
    lexical_search,
    license_scan,
    packing,
    personal_data,
    quality_fm,
    secret_scan,
    simhash,
    source_mix,
    topk_search,
    toxicity_crf,
)
from flowcheck.llm.texts import held_out, sampled
from flowcheck.sources.tables import read_table

PREDICT_FROM = 0.3  # scores from here on count as label 1
METADATA = ("n_chars",)


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, rows: int | tuple[int, int], kept_out: tuple[int, int]) -> DataFrame:
    """About ``rows`` documents of each label, 0 and 1 (or one number for each), none of the fold ``kept_out`` (folds, fold)."""
    most = rows if isinstance(rows, tuple) else (rows, rows)
    known = labels.where(F.col("doc_id").isNotNull() & ~held_out("doc_id", *kept_out))
    picked = [sampled(known.where(F.col(label) == value), "doc_id", most[value]) for value in (0, 1)]
    known = picked[0].unionByName(picked[1]).groupBy("doc_id").agg(F.min(label).alias("_label"))
    return docs.select("doc_id", *[c for c in ("text", *METADATA) if c in docs.columns]).join(F.broadcast(known), "doc_id")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, with the offsets of offending words."""
    docs, fold = read_table(spark, sf_dir, "documents"), (4, 2)
    training = labelled_documents(docs, read_table(spark, sf_dir, "labels"), "toxic", toxicity_crf.SAMPLE_ROWS, fold)
    scored = toxicity_crf.score(docs, toxicity_crf.train(training, "_label"), {"doc_id": "doc_id", "held_out": held_out("doc_id", *fold)})
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a model learned from the labelled ones."""
    docs, fold = read_table(spark, sf_dir, "documents"), (5, 0)
    training = labelled_documents(docs, read_table(spark, sf_dir, "labels"), "quality", quality_fm.SAMPLE_ROWS, fold)
    model = quality_fm.train(training, "_label", METADATA)
    scored = quality_fm.score(docs, model, {"doc_id": "doc_id", "held_out": held_out("doc_id", *fold)}, METADATA)
    return scored.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))


def identify_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document."""
    docs, fold = read_table(spark, sf_dir, "documents"), (5, 0)
    model = language_id.train(docs.where(~held_out("doc_id", *fold)))
    return language_id.identify(docs, model, {"doc_id": "doc_id", "held_out": held_out("doc_id", *fold)})


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies to take of every document so that sources meet their target weights."""
    return source_mix.mix(read_table(spark, sf_dir, "documents"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan(read_table(spark, sf_dir, "documents"), {"doc_id": "doc_id"})


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, sf_dir, "documents")
    return personal_data.scan(docs, personal_data.train(docs), {"doc_id": "doc_id"})


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return topk_search.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan(read_table(spark, sf_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    return decontaminate.leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens, with a checksum of its token ids.

    ``vocabulary`` is a rank file; by default the byte-level one in the folder of TOKENIZER_DIR.
    """
    ranks = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()
    pieces = packing.pieces(read_table(spark, sf_dir, "documents"), ranks, {"doc_id": "doc_id"})
    return packing.place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by shared words."""
    return lexical_search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
