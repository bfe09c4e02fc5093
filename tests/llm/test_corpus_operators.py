"""Classifiers by held-out accuracy; grouping, search and mixing against brute force, on small made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from flowcheck.llm import language_id, quality_fm, simhash, source_mix, topk_search, toxicity_crf

ID = {"doc_id": "doc_id"}


def _texts(words, count, seed, extra=()):
    source = random.Random(seed)
    return [" ".join(source.choices(words, k=40) + list(source.sample(extra, min(2, len(extra))))) for _ in range(count)]


WORDS = [a + b for a in "ba de fi go ku la me no".split() for b in "n r s t l".split()]


@pytest.mark.parametrize("operator", [quality_fm, toxicity_crf])
def test_classifiers_tell_new_texts_apart(spark, operator):
    marked = ["grumbleface", "nitwitty", "dunderhead"]  # invented insults
    rows = [(i, t, 0) for i, t in enumerate(_texts(WORDS, 150, 1))] + [(200 + i, t, 1) for i, t in enumerate(_texts(WORDS, 60, 2, marked))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = operator.train(docs.where("doc_id % 3 > 0"), "label")
    scores = {r.doc_id: r.score for r in operator.score(docs.where("doc_id % 3 = 0"), model, ID).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(s >= 0.5) == (i >= 200) for i, s in scores.items()]) >= 0.95


def test_insults_of_a_small_language_are_learned(spark):
    """Ten of 600 toxic documents are in a language of their own; the insults are invented."""
    small = [w[::-1] for w in WORDS]
    rows = [(t, 0) for t in _texts(WORDS, 2300, 11) + _texts(small, 100, 12)]
    rows += [(t, 1) for t in _texts(WORDS, 590, 13, ["grumbleface", "nitwitty"]) + _texts(small, 10, 14, ["zwurbelkopf"])]
    model = toxicity_crf.train(spark.createDataFrame(rows, "text string, label int"), "label")
    new = [(i, t) for i, t in enumerate(_texts(small, 20, 15) + _texts(small, 20, 16, ["zwurbelkopf"]))]
    scores = {r.doc_id: r.score for r in toxicity_crf.score(spark.createDataFrame(new, "doc_id long, text string"), model, ID).collect()}
    assert all((s >= 0.5) == (i >= 20) for i, s in scores.items())


def test_transitions_are_fitted():
    """Expected transitions come close to the true ones; marked words (the last ten) stand in pairs."""
    random_ = np.random.default_rng(3)
    width = 1 + len(toxicity_crf.BEGINNINGS)
    rows = []
    for i in range(200):
        words = random_.integers(0, 300, 40)
        if i % 2:
            words[[5, 6, 20, 21]] = random_.integers(300, 310, 4)
        rows.append((i % 2, np.repeat(words, width).astype(np.int32).tobytes()))
    field = toxicity_crf._fit(pd.DataFrame(rows, columns=["label", "features"]))
    features = np.concatenate([np.frombuffer(f, dtype=np.int32).reshape(-1, width) for _, f in rows])
    _, expected = toxicity_crf._marginals(field.log_odds(features), field.transition, field.start, np.arange(0, 8001, 40))
    assert expected[1, 1] == pytest.approx(200, rel=0.05) and expected[0, 1] == pytest.approx(200, rel=0.05)
    assert not np.allclose(field.transition.sum(1), 1)  # no longer the shares they began with


def test_pair_weights_equal_the_double_loop():
    random_ = np.random.default_rng(1)
    size = quality_fm.BUCKETS + quality_fm.STATISTICS
    model = quality_fm.FactorisationMachine(
        0.1, random_.normal(size=size), random_.normal(size=(size, 4)), np.zeros(quality_fm.STATISTICS), np.ones(quality_fm.STATISTICS)
    )
    entries = quality_fm.Entries(np.array([3, 5, 9]), np.array([0.2, 0.1, 0.3]), np.array([0, 3]), random_.normal(size=(1, quality_fm.STATISTICS)) * 0.1)
    x = np.zeros(size)
    x[entries.bucket], x[quality_fm.BUCKETS :] = entries.value, entries.dense[0] / 2
    used = np.flatnonzero(x)
    total = 0.1 + x @ model.weights + sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in used for j in used if i < j)
    assert model.score(entries)[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_marginals_equal_a_sum_over_all_taggings():
    random_ = np.random.default_rng(2)
    odds, start = random_.normal(size=7), np.array([0.7, 0.3])
    transition = np.array([[0.8, 0.2], [0.4, 0.6]])
    first = np.array([0, 4, 4, 7])  # the second document is empty
    found, _ = toxicity_crf._marginals(odds, transition, start, first)
    for a, b in ((0, 4), (4, 7)):
        weight = np.zeros((b - a, 2))
        for code in range(1 << (b - a)):
            tags = [code >> i & 1 for i in range(b - a)]
            w = start[tags[0]] * np.prod([transition[x, y] for x, y in zip(tags, tags[1:])]) * np.exp(odds[a:b] @ tags)
            for i, tag in enumerate(tags):
                weight[i, tag] += w
        assert found[a:b] == pytest.approx(weight[:, 1] / weight.sum(1))


def test_language_of_new_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts(WORDS, 40, 3))] + [(100 + i, t, "y") for i, t in enumerate(_texts([w[::-1] for w in WORDS], 40, 4))]
    docs = spark.createDataFrame([*rows, (999, "12 %", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs, language_id.train(docs.where("doc_id % 2 = 0")), ID).collect()}
    assert found.pop(999) == "und"
    assert all(lang == ("x" if i < 100 else "y") for i, lang in found.items())


def test_a_rare_language_is_learned_whole(spark):
    """Five of 2005 labelled rows are in language y; at most 20 of each are learned from."""
    small = [w[::-1] for w in WORDS]
    rows = [(i, t, "x") for i, t in enumerate(_texts(WORDS, 2000, 17))] + [(3000 + i, t, "y") for i, t in enumerate(_texts(small, 5, 18))]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20)
    assert model.languages == ["x", "y"] and np.exp(model.log_prior) == pytest.approx([2000 / 2005, 5 / 2005])
    new = spark.createDataFrame(list(enumerate(_texts(small, 9, 19))), "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify(new, model, ID).collect()} == {"y"}


def _groups(rows, distance=2):
    prints = {}
    for key, text in rows:
        words = (text or "").lower().encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {key: key for key in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= distance) for a in prints}
    return {key: (f"{prints[key]:016x}", group[key]) for key in prints}


@pytest.mark.parametrize("paired", [0, simhash.PAIRED])
def test_near_duplicate_groups(spark, monkeypatch, paired):
    """Also with every index entry treated as a large one."""
    monkeypatch.setattr(simhash, "PAIRED", paired)
    source = random.Random(7)
    long = source.choices(WORDS, k=600)
    rows = [(i, " ".join(long[: 600 - i % 9])) for i in range(40)] + [(50 + i, t) for i, t in enumerate(_texts(WORDS, 30, 8))]
    rows += [(90, None), (91, " "), (92, "one two"), (93, "ONE two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()} == _groups(rows)


def test_search_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK", 16)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 4)
    monkeypatch.setattr(topk_search, "SLICE", 3)
    random_ = np.random.default_rng(5)
    vectors = {i: random_.normal(size=8).round(1).tolist() for i in range(70)}
    vectors |= {i: vectors[1] for i in range(70, 100)}  # ties
    odd = [(200, None), (220, [1.0] * 7 + [float("nan")]), (240, [1.0] * 7 + [None])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = topk_search.search(table, table.where("vec_id % 20 = 0"), k=6).collect()
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    right = []
    for q in range(0, 100, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:6]
        right += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == right


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP", 20)
    source = random.Random(9)
    rows = [(i, "w " * source.randint(1, 60), source.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix(docs).collect()
    by_source = {}
    for r in found:
        assert r.taken == r.copies * r.size <= 3 * r.size
        by_source.setdefault(dict((i, s) for i, _, s in rows)[r.doc_id], []).append(r)
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=60)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r.size for r in found))
    assert sorted(found) == sorted(source_mix.mix(docs.repartition(7)).collect())
