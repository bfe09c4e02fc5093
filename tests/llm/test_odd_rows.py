"""Every text operator on the rows that break naive code: nulls, blanks, long texts, repeats, clashing columns."""

import pytest
from pyspark.sql import functions as F

from flowcheck.llm import (
    decontaminate,
    language_id,
    license_scan,
    personal_data,
    quality_fm,
    secret_scan,
    simhash,
    source_mix,
    toxicity_crf,
)

ID = {"doc_id": "doc_id"}
ROWS = [
    (1, None, "a", 1),
    (2, "", None, 0),
    (3, " \n\t ", "a", 1),
    (4, "word " * 60_000, "a", 0),
    (5, "x" * 200_000, "b", 1),
    (6, "7 é 漢字 😀 7", "b", 0),
    (7, "twice the same row", "b", 1),
    (7, "twice the same row", "b", 1),
    (None, "a row without an id", "b", 0),
]
SCHEMA = "doc_id long, text string, source string, label int"


def quality(docs):
    return quality_fm.score(docs, quality_fm.train(docs, "label"), ID)


def toxicity(docs):
    return toxicity_crf.score(docs, toxicity_crf.train(docs, "label"), ID)


def language(docs):
    return language_id.identify(docs, language_id.train(docs, "source"), ID)


def decontamination(docs):
    index = decontaminate.ItemIndex.of([("q", "does the moon always show one side"), ("none", None), ("short", "yes")])
    return decontaminate.find_items(docs, index, ID)


OPERATORS = {
    "quality": quality,
    "toxicity": toxicity,
    "language": language,
    "secrets": lambda docs: secret_scan.scan(docs, ID),
    "redaction": lambda docs: secret_scan.redacted(docs, ID),
    "personal data": lambda docs: personal_data.scan(docs, personal_data.train(docs), ID),
    "near duplicates": simhash.near_duplicates,
    "decontamination": decontamination,
    "mix": source_mix.mix,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for clash in ("score", "spans", "bits", "size", "matches", "_text"):
        docs = docs.withColumn(clash, F.lit("mine"))
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in ROWS)
    twice = [r for r in found if r.doc_id == 7]
    assert twice[0] == twice[1]


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_licenses_of_odd_rows(spark):
    assert license_scan.scan(spark.createDataFrame(ROWS, SCHEMA)).collect() == []
    assert license_scan.scan(spark.createDataFrame([], SCHEMA)).collect() == []
