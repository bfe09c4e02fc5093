"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, redact, mix.

Each stage takes all documents its predecessor kept and returns a table with the columns of
``documents``; the last returns the mix. Between stages the documents lie as Parquet in the
folder of ``spark.checkpoint.dir``, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcheck.llm import decontaminate, quality_fm, secret_scan, simhash, source_mix
from flowcheck.llm.queries import METADATA, PREDICT_FROM, labelled_documents
from flowcheck.llm.storage import written
from flowcheck.sources.tables import read_table


def row_key(docs: DataFrame) -> Column:
    """A key of every stored row, also where ids are missing or repeated: its id, content and place.

    It sorts by id, rows without one first. ``content`` is the same on every run; the place in
    the stored files tells equal rows apart.
    """
    stored = docs.metadataColumn("_metadata")
    content = F.xxhash64("doc_id", "source", "text").alias("content")
    return F.struct("doc_id", content, F.xxhash64(stored["file_path"]).alias("file"), stored["row_index"].alias("place"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    training = labelled_documents(docs, read_table(spark, sf_dir, "labels"), "quality", quality_fm.SAMPLE_ROWS, (5, 0))
    model = quality_fm.train(training, "_label", METADATA)
    scored = quality_fm.score(docs, model, {"row": F.struct(*docs.columns)}, METADATA)
    return scored.where(F.col("score") >= PREDICT_FROM).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one without an id, or else that with the smallest id.

    Different texts under one id are different documents.
    """
    keyed = docs.withColumn("_row", row_key(docs))
    groups = simhash.near_duplicates(keyed, "_row")
    kept = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return keyed.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, with its new length."""
    clean = secret_scan.redacted(docs, {"row": F.struct(*[c for c in docs.columns if c != "text"])}).select("row.*", "text")
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with how many copies to take and how many words these have."""
    keyed = docs.withColumn("_row", row_key(docs))
    mixed = source_mix.mix(keyed, key="_row", drawn_by="key.content").where("copies > 0")
    return keyed.drop(*[c for c in mixed.columns if c != "_row"]).join(mixed, "_row").drop("_row")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
