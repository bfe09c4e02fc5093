"""Rank documents for each query text by the words they share, exactly.

A word's weight grows with its rarity, and its occurrences in a document count less and less the
longer the document is; all sums are whole numbers, so ranks agree on any cluster. Words are runs
of letters and digits, A-Z in lower case, and every other non-ASCII character belongs to a word.

Most documents share some frequent word with a query, so scoring them all is wasted work. Each
task instead takes its documents in batches. For one query, a bitmap per word says which documents
hold it; together they give every document a mask of the words it matched, and documents with
equal masks form a group. What a group can score at most is known from its mask. Groups are scored
from the highest such bound on, until the next bound is below the worst of the best scores found
so far. The bests of all tasks are merged in two steps.

Null and empty texts hold no words and are never ranked, nor is a document that shares none;
repeated rows are ranked each, very long texts whole. A repeated query gets its own ranks, a null
or empty one none. Equal scores rank by ascending key, nulls last. Further columns play no part.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.llm.storage import written
from flowcheck.llm.texts import Texts, map_texts

TOP = 20
SCALE = 1_000_000_000
QUERY_BYTES = 8 << 20  # text of queries that one pass over the documents answers
GROUPED = 16_384  # documents grouped at a time
_MERGED = 256  # groups of tasks whose bests are merged first

# ASCII characters that belong to no word end one; A-Z become a-z.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass
class Queries:
    """Some query texts as numbered words: which ones each holds, and how often."""

    keys: list[object]
    words: dict[bytes, int]
    held: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[object, str | None]]) -> "Queries":
        words: dict[bytes, int] = {}
        held = []
        for _, text in rows:
            found = Counter(words_of((text or "").encode()))
            numbers = [words.setdefault(word, len(words)) for word in found]
            held.append((np.array(numbers, dtype=np.int64), np.array(list(found.values()), dtype=np.int64)))
        return cls([key for key, _ in rows], words, held)


@dataclass
class Corpus:
    """What scores need to know of all documents."""

    documents: int  # with at least one word
    words: int  # with repeats
    weights: np.ndarray  # of each query word


def matched_words(docs: DataFrame, queries: Queries, key: str, text: str = "text") -> DataFrame:
    """Return key, ``size`` (all words of the document) and the query words it holds, with their occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(queries.words)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        sizes, ends, numbers, times = [], [0], [], []
        for i in range(len(texts)):
            found = words_of(texts.encoded(i))
            counts = Counter(found)
            held = counts.keys() & known.value.keys()
            sizes.append(len(found))
            numbers += [known.value[word] for word in held]
            times += [counts[word] for word in held]
            ends.append(len(numbers))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (numbers, times)]
        return {"size": pa.array(sizes, pa.int64()), "held": lists[0], "times": lists[1]}

    return map_texts(docs, {"_key": key}, work, "size bigint, held array<int>, times array<int>", text)


def corpus(matched: DataFrame, words: int) -> Corpus:
    """Count documents and words, and weigh each query word by the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(words, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=words)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["word", "n"])

    documents, size = matched.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    counted = matched.select("held").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    weights = np.zeros(words, dtype=np.int64)
    for word, n in counted:
        weights[word] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    return Corpus(documents, size, weights)


class Batch:
    """Some documents, by word: which of them hold it, and what it adds to the score of each."""

    def __init__(self, sizes: np.ndarray, held: pa.ListArray, times: pa.ListArray, known: Corpus) -> None:
        self.documents = len(sizes)
        ends = held.offsets.to_numpy()
        document = np.repeat(np.arange(self.documents), np.diff(ends))
        word, often = held.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        # In Python's whole numbers, which never overflow.
        length = np.array([75 + 25 * n * known.documents // known.words if n else 75 for n in sizes.tolist()], dtype=np.int64)
        adds = known.weights[word] * (SCALE * often // (1000 * often + 12 * length[document]))
        order = np.argsort(word, kind="stable")
        self.document, self.adds = document[order], adds[order]
        self.first = np.searchsorted(word[order], np.arange(len(known.weights) + 1))
        filled = np.flatnonzero(np.diff(self.first))
        self.most = np.zeros(len(known.weights), dtype=np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.adds, self.first[filled])

    def postings(self, word: int) -> slice:
        return slice(self.first[word], self.first[word + 1])

    def masks(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different masks of matched words, one bit per word, and the mask number of each document."""
        bits = np.zeros((self.documents, -(-len(words) // 64)), dtype=np.uint64)
        for i, word in enumerate(words):
            bits[self.document[self.postings(word)], i // 64] |= np.uint64(1 << i % 64)
        number = np.zeros(self.documents, dtype=np.int64)
        for column in bits.T:  # tell masks apart 64 words at a time
            _, part = np.unique(column, return_inverse=True)
            _, example, number = np.unique(number * (part.max() + 1) + part, return_index=True, return_inverse=True)
        held = bits[example][:, np.arange(len(words)) // 64] >> (np.arange(len(words)) % 64).astype(np.uint64) & np.uint64(1)
        return held.astype(np.int64), number

    def scores(self, words: np.ndarray, repeats: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, given in order."""
        total = np.zeros(len(documents), dtype=np.int64)
        for word, times in zip(words, repeats):
            own = self.postings(word)
            at = np.searchsorted(self.document[own], documents)
            there = at < own.stop - own.start
            at = own.start + at[there]
            total[there] += np.where(self.document[at] == documents[there], times * self.adds[at], 0)
        return total

    def best(self, words: np.ndarray, repeats: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top`` for a query, with their scores; none below ``least``."""
        there = self.most[words] > 0
        words, repeats = words[there], repeats[there]
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        if not len(words):
            return found, scores
        held, number = self.masks(words)
        bound = held @ (repeats * self.most[words])
        groups = np.argsort(-bound, kind="stable")
        members = np.argsort(number, kind="stable")
        first = np.searchsorted(number[members], np.arange(len(bound) + 1))
        at, step = 0, 1
        while at < len(groups) and bound[groups[at]] >= max(least, 1):
            # Score a few more groups each time, as long as one can still reach the bests.
            part = [g for g in groups[at : at + step] if bound[g] >= max(least, 1)]
            documents = np.sort(np.concatenate([members[first[g] : first[g + 1]] for g in part]))
            found = np.concatenate([found, documents])
            scores = np.concatenate([scores, self.scores(words, repeats, documents)])
            if len(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            at, step = at + step, step * 2
        kept = scores >= max(least, 1)
        return found[kept], scores[kept]


def _bests(matched: DataFrame, queries: Queries, known: Corpus, top: int, grouped: int) -> DataFrame:
    """The best documents of each task for each query."""
    shared = matched.sparkSession.sparkContext.broadcast((queries.held, known))
    key_type = matched.schema["_key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = shared.value
        bests: list[list[tuple[int, object]]] = [[] for _ in held]
        least = [1] * len(held)
        for whole in batches:
            for start in range(0, len(whole), grouped):
                part = whole.slice(start, grouped)
                batch = Batch(part.column("size").to_numpy(), part.column("held"), part.column("times"), known)
                for query, (words, repeats) in enumerate(held):
                    documents, scores = batch.best(words, repeats, top, least[query])
                    if not len(documents):
                        continue
                    keys = part.column("_key").take(pa.array(documents)).to_pylist()
                    merged = bests[query] + list(zip(scores.tolist(), keys))
                    merged.sort(key=lambda found: (-found[0], found[1] is None, found[1] or 0))
                    bests[query] = merged[:top]
                    least[query] = merged[top - 1][0] if len(merged) >= top else 1
        rows = [(query, key, score) for query, found in enumerate(bests) for score, key in found]
        if rows:
            types = (pa.int64(), whole.schema.field("_key").type, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["query", "_key", "score"])

    return matched.mapInArrow(run, f"query bigint, _key {key_type}, score bigint")


def query_passes(queries: DataFrame, key: str, text: str = "text") -> Iterator[Queries]:
    """The queries in parts of bounded size; a usual set is one part."""
    named = queries.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / QUERY_BYTES))
    for part in range(parts):
        yield Queries.of([tuple(r) for r in named.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part).collect()])


def search(
    docs: DataFrame, queries: DataFrame, key: str = "doc_id", query_key: str = "item_id", top: int = TOP, grouped: int = GROUPED
) -> DataFrame:
    """Return ``query_key``, rank (from 1), ``key`` and score of the ``top`` best documents for each query."""
    spark, found = docs.sparkSession, None
    for part in query_passes(queries, query_key):
        matched = written(matched_words(docs, part, key), "matched_words")
        bests = _bests(matched, part, corpus(matched, len(part.words)), top, grouped).withColumn("_some", F.spark_partition_id() % _MERGED)
        order = [F.col("score").desc(), F.col("_key").asc_nulls_last()]
        for group in (["query", "_some"], ["query"]):
            bests = bests.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
        names = queries.select(query_key).schema.add("query", "long")
        named = spark.createDataFrame([(name, i) for i, name in enumerate(part.keys)], names)
        ranked = bests.join(F.broadcast(named), "query").select(query_key, "rank", F.col("_key").alias(key), "score")
        found = ranked if found is None else found.unionByName(ranked)
    return found
