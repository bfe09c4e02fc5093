"""Texts are judged alone, at any length and in any script. Sentences and credentials are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from flowcheck.llm import decontaminate, language_id, license_scan, secret_scan, toxicity_crf
from flowcheck.llm.texts import Texts

ID = {"doc_id": "doc_id"}
CHINESE = "月亮总是以同一面朝向地球因为它的自转周期与公转周期相同"
JAPANESE = "月はいつも同じ面を地球に向けているのはなぜですか、答えなさい"
THAI = "ทำไมดวงจันทร์จึงหันด้านเดียวเข้าหาโลกเสมอ"


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_language_grams_stay_in_their_document():
    texts = ["Ab", "", "é", "c 1 漢d", "x", "zz top"] * 3
    random.Random(1).shuffle(texts)
    together, first, _ = language_id._grams(Texts.of(texts))
    for text, a, b in zip(texts, first, first[1:]):
        alone, _, _ = language_id._grams(Texts.of([text]))
        assert (together[:, a:b] == alone).all()


def test_language_grams_count_plain_pairs_and_triples():
    """Equal n-grams share a bucket, different ones hardly ever, wherever they stand."""
    texts = ["banana band", "ana", "Bandana!"]
    buckets, first, _ = language_id._grams(Texts.of(texts))
    for row, size in zip(buckets, language_id.SIZES):
        plain = []
        for text in texts:
            padded = "".join(c if c.isalpha() else " " for c in text.lower()) + " " * size
            plain += [padded[i : i + size] for i in range(len(text))]
        assert sorted(Counter(plain).values()) == sorted(Counter(row.tolist()).values())
        assert len({(p, b) for p, b in zip(plain, row.tolist())}) == len(set(plain))


def test_characters_of_spaceless_scripts_are_words():
    texts = Texts.of(["a漢字b cd", "漢", "", "ไทย é-λόγος", "가나 다"])
    starts, ends, first = texts.loose_words()
    words = [texts.data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(first, first[1:])] == [["a", "漢", "字", "b", "cd"], ["漢"], [], ["ไ", "ท", "ย", "é", "λόγος"], ["가나", "다"]]


@pytest.mark.parametrize("item", [CHINESE, JAPANESE, THAI])
def test_benchmark_items_without_spaces_are_found(spark, item):
    middle = len(item) // 2
    texts = ["前文" + item + "后文", "x " + item[:middle] + "新" + item[middle + 1 :], item[: middle // 2], "月亮和地球"]
    index = decontaminate.ItemIndex.of([("moon", item)])
    found = {r.doc_id: r.matches for r in decontaminate.find_items(documents(spark, texts), index, ID).collect()}
    assert [len(found[i]) for i in range(4)] == [1, 1, 0, 0]
    assert (found[0][0].start, found[0][0].end) == (2, 2 + len(item))


def test_ordinary_words_are_no_secrets(spark):
    prose = [
        "The private key is required for this step.", "authorization is performed by the gate", "Credentials: Administrator", "pin is somewhere else",
        "The access key: underneath the doormat",
    ]
    drawn = random.Random(4)
    values = ["".join(drawn.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=14)) for _ in range(200)]
    rows = secret_scan.scan(documents(spark, prose + [f"the private key is {v}" for v in values]), ID).orderBy("doc_id").collect()
    assert [r.spans for r in rows[: len(prose)]] == [""] * len(prose)
    assert np.mean([r.n_context == 1 for r in rows[len(prose) :]]) >= 0.98


@pytest.mark.parametrize("text,name", [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", None),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Licensed under CC BY-NC-ND 4.0.", None),
])
def test_a_license_is_named_rightly_or_not_at_all(spark, text, name):
    assert [r.license for r in license_scan.scan(documents(spark, [text])).collect()] == ([name] if name else [])


def test_alignment_equals_trying_every_edit():
    def plainly(template, words):
        """Matches of the best alignment of two beginnings, by the full table."""
        table = {}
        for i in range(len(template) + 1):
            for j in range(len(words) + 1):
                ways = [(0.0, 0)] if i == j == 0 else []
                if i:
                    ways.append((table[i - 1, j][0] - 0.5, table[i - 1, j][1]))
                if j:
                    ways.append((table[i, j - 1][0] - 0.5, table[i, j - 1][1]))
                if i and j:
                    same = template[i - 1] == words[j - 1]
                    ways.append((table[i - 1, j - 1][0] + (1 if same else -0.5), table[i - 1, j - 1][1] + same))
                table[i, j] = max(ways)
        return max(table.values())[1]

    drawn = random.Random(8)
    for _ in range(200):
        template, words = ([drawn.randint(0, 3) for _ in range(drawn.randint(1, 8))] for _ in range(2))
        assert license_scan.align(np.array(template), np.array(words))[0] == plainly(template, words)


def test_long_clean_texts_stay_clean(spark):
    words = [a + b for a in "ba de fi go ku la me no".split() for b in "n r s t l".split()]
    drawn = random.Random(9)

    def text(size, extra=()):
        return " ".join(drawn.choices(words, k=size) + list(extra))

    rows = [(text(40), 0) for _ in range(300)] + [(text(40, ["grumbleface", "nitwitty"]), 1) for _ in range(100)]  # invented insults
    model = toxicity_crf.train(spark.createDataFrame(rows, "text string, label int"), "label")
    long = text(150_000)
    new = documents(spark, [long, long + " grumbleface nitwitty " + long, text(20)])
    clean, toxic, short = (r.score for r in toxicity_crf.score(new, model, ID).orderBy("doc_id").collect())
    assert clean < 0.3 and short < 0.3 and toxic >= 0.5
