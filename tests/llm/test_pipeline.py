"""The corpus pipeline on made-up documents, odd ones and an empty table included."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

ITEM = "which of these three rivers runs north before it meets the sea"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _landed(spark, folder, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for clash in ("score", "size", "matches", "component_id", "copies"):
        docs = docs.withColumn(clash, F.lit("mine"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(not (r[1] or "").startswith("|")), 0) for r in rows if r[0]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_takes_effect(spark, scratch_dir):
    source = random.Random(1)
    words = [a + b for a in "ba de fi go ku la".split() for b in "n r s t l".split()]
    good = [" ".join(source.choices(words, k=80)) for _ in range(120)]
    bad = ["| " + " | ".join(source.choices(words, k=60)) for _ in range(60)]
    rows = [(i + 1, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(good + bad)]
    rows += [(500, good[0], None, None, None), (501, good[1] + " " + ITEM + " " + good[2], "en", "a", 1)]
    rows += [(502, good[3] + " password=f00dfeed99 " + good[4], "en", "a", 1), (None, good[5], "en", "a", 1)]
    rows += [(503, "long " * 50_000, "en", "b", 1), (504, None, None, None, None), (505, "", "en", "a", 0), (506, good[6] + good[7], "en", "a", 1)] * 2
    docs = _landed(spark, scratch_dir, rows)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, scratch_dir), name.replace(" ", "_"))
        if name != "mix":
            assert docs.columns == before
        kept.append({r.doc_id: r for r in docs.collect()})
    quality, single, clean, redacted, mixed = kept
    assert not any(121 <= (i or 0) <= 180 for i in quality) and {1, 120, 500, 501, 502, None} <= set(quality)
    assert 1 in single and 500 not in single and None in single
    assert set(single) - set(clean) == {501}
    assert "f00dfeed99" not in redacted[502].text and "[secret]" in redacted[502].text and redacted[502].n_chars == len(redacted[502].text)
    assert all(r.copies > 0 and r.taken == r.copies * r.size for r in mixed.values())


def test_rows_without_or_with_repeated_ids_stay(spark, scratch_dir):
    """One source delivers no ids, another one id for all its texts."""
    source = random.Random(2)
    words = [a + b for a in "ba de fi go ku la".split() for b in "n r s t l".split()]
    rows = [(None if i % 2 else 7, " ".join(source.choices(words, k=80)), "en", "ab"[i % 2], 1) for i in range(60)]
    spark.createDataFrame(rows + rows[:9], SCHEMA).write.parquet(f"{scratch_dir}/stored")
    docs = spark.read.parquet(f"{scratch_dir}/stored")
    single = corpus_pipeline.written(corpus_pipeline.keep_one_of_each_group(spark, docs, scratch_dir), "single")
    assert sorted(r.text for r in single.collect()) == sorted(r[1] for r in rows)
    mixed = corpus_pipeline.mix_by_source(spark, single, scratch_dir).collect()
    for name in "ab":
        own = [r for r in mixed if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 80
    assert len({r.text for r in mixed}) == len(mixed)


def test_empty_table(spark, scratch_dir):
    _landed(spark, scratch_dir, [])
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
