"""Packing against an exhaustive search, the token ids against the tokenizers library, and whole round trips."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowcheck.llm import packing

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
TEXTS = [
    None, "", " ", "It's 1 day.\n\n  Naïve café, 漢字 😀 x", "word " * 4000, "x" * 30_000, "a <|endoftext|> b",
    "twice the same row", "twice the same row", " \t\n" * 500,
]


def fewest(sizes, most):
    """The least number of sequences, by trying every way to fill them."""
    sizes, best = sorted(sizes, reverse=True), len(sizes)

    def fill(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[i]}:
            rest = list(rooms)
            rest.remove(room)
            fill(i + 1, [*rest, room - sizes[i]])
        fill(i + 1, [*rooms, most - sizes[i]])

    fill(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    drawn = random.Random(5)
    for _ in range(600):
        most = drawn.choice([10, 20, 30])
        least = drawn.choice([1, most // 5, most // 4, most // 3])
        sizes = [drawn.randint(least, most) for _ in range(drawn.randint(1, 9))]
        left = dict(Counter(sizes))
        fixed = sum(times for _, times in packing.fixed_sets(left, most))
        assert fixed + fewest(list(Counter(left).elements()), most) == fewest(sizes, most)


def test_the_plan_holds_every_piece_and_wastes_little():
    sizes = np.clip(np.random.default_rng(2).lognormal(5.5, 1, 100_000).astype(int), 1, 1024)
    plan = packing.plan(dict(Counter(sizes.tolist())))
    held = Counter()
    for contents, times in plan:
        assert sum(size * many for size, many in contents) <= 1024
        held.update({size: many * times for size, many in contents})
    assert held == Counter(sizes.tolist())
    assert sum(times for _, times in plan) <= 1.001 * sizes.sum() / 1024 + 1


def test_documents_come_back_whole(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id")], "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("mine") for c in ("length", "ids", "pieces", "offset", "_size")}).repartition(3)
    placed = packing.place(packing.pieces(docs, RANKS, {"doc_id": "doc_id"})).cache()
    rows = placed.collect()
    reader = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    for number, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == reader.encode(text or "", add_special_tokens=False).ids + [packing.CLOSING_ID]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert all(r.length == packing.SEQUENCE_TOKENS for r in own[1:])
    packed = {r.sequence_id: r.ids for r in packing.sequences(placed).collect()}
    assert sum(map(len, packed.values())) == 4 * sum(r.length for r in rows)
    for r in rows:
        assert packed[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
        assert len(packed[r.sequence_id]) <= 4 * packing.SEQUENCE_TOKENS


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.place(packing.pieces(docs, RANKS, {"doc_id": "doc_id"})).collect() == []


@pytest.mark.parametrize("most", [1, 7, 1024])
def test_only_the_first_piece_is_short(most):
    lengths = np.array([1, 2, 7, 8, 1024, 1025, 5000])
    count, start, length = packing.cut(lengths, most)
    assert count.tolist() == [-(-n // most) for n in lengths.tolist()]
    at = 0
    for n, many in zip(lengths.tolist(), count.tolist()):
        own = length[at : at + many].tolist()
        assert sum(own) == n and own[1:] == [most] * (many - 1) and 0 < own[0] <= most
        assert start[at : at + many].tolist() == [sum(own[:i]) for i in range(many)]
        at += many
