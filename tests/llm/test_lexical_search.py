"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowcheck.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plainly(docs, queries, top):
    held = [(key, Counter(words(text))) for key, text in docs]
    filled = [c for _, c in held if c]
    documents, total = len(filled), sum(sum(c.values()) for c in filled)
    rare = Counter(word for c in filled for word in c)
    out = []
    for name, text in queries:
        scores = []
        for key, counts in held:
            m = 75 + 25 * sum(counts.values()) * documents // max(total, 1)
            score = 0
            for word in words(text):
                if counts[word]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * rare[word] + 1)))
                    score += weight * (10**9 * counts[word] // (1000 * counts[word] + 12 * m))
            if score:
                scores.append((-score, key is None, key))
        out += [(name, i + 1, key, -score) for i, (score, _, key) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.mark.parametrize("grouped", [7, 16_384])
def test_ranks_equal_a_full_scan(spark, grouped):
    drawn = random.Random(3)
    many = [f"w{i}é" for i in range(90)] + ["The", "漢字", "x7"]
    often = [1 / (i + 1) for i in range(len(many))]
    docs = [(i, " ".join(drawn.choices(many, often, k=drawn.randint(0, 30)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "the-THE_the"), (1004, "w0é " * 30_000), (1005, docs[5][1]), (None, docs[6][1])]
    queries = [(1, " ".join(drawn.choices(many, k=20))), (2, " ".join(many)), (3, "the the w0é"), (4, None), (5, ""), (6, "unseen")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("mine") for c in ("score", "size", "held", "query")})
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(0))
    found = lexical_search.search(table.repartition(3), asked, top=10, grouped=grouped)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plainly(docs, queries, 10)


def test_repeated_rows_are_ranked_each(spark):
    docs = spark.createDataFrame([("a", "one word"), ("a", "one word"), ("b", "other")], "name string, text string")
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert [(r.rank, r.name) for r in lexical_search.search(docs, asked, key="name").orderBy("rank").collect()] == [(1, "a"), (2, "a")]


def test_empty_tables_give_empty_results(spark):
    docs, none = spark.createDataFrame([(1, "a word")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    asked, nothing = (df.withColumnRenamed("doc_id", "item_id") for df in (docs, none))
    assert lexical_search.search(none, asked).collect() == []
    assert lexical_search.search(docs, nothing).collect() == []
