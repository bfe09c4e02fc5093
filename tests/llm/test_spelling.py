"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from flowcheck.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def plainly(counts):
    """Every column by its definition, from all pairs of words."""
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in words if one_edit_apart(v, w)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def test_forms_roots_and_neighbours(spark):
    drawn = random.Random(7)
    counts = {"".join(drawn.choices("aabé", k=drawn.randint(3, 6))): drawn.choice([1, 2, 3, 25, 300, 4000]) for _ in range(400)}
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 500}  # repeated letters: one neighbour, many ways
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plainly(counts)


def test_words_of_odd_texts(spark):
    texts = [None, "", "short words", "Colours COLOURS colours2colours", "ÉCOLIÈRE école-écolière", "Ωcolours漢", "abcdefgh" * 20_000] * 2
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").withColumn("word", F.lit("mine"))
    expected = Counter()
    for text in texts:
        lowered = (text or "").encode().lower().decode()
        expected.update(run for run in re.findall("[a-zà-ÿÀ-ß]+", lowered) if len(run) >= 7)
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == dict(expected)


def test_no_words_give_no_rows(spark):
    assert spelling.variants(spelling.count_words(spark.createDataFrame([(None,)], "text string"))).collect() == []
    assert spelling.variants(spelling.count_words(spark.createDataFrame([], "text string"))).collect() == []
