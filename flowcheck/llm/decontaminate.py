"""Find benchmark items inside documents, also when some of their words were changed.

An item counts as found where a document has a stretch of words within edit distance of a
fifth of the item's words. The search has three steps:

* Windows as long as an item are placed wherever the document shares a short run of words
  with it. A run of that length survives any permitted number of edits, so no window that
  could match is missed.
* Each window's word sequence takes a random walk (it repeats or skips words by hashed coin
  flips) that turns edit distance into Hamming distance. Keys made of a few sampled steps,
  over many repeated walks, then look up items in an index; near sequences share a key
  with high probability.
* Looked-up pairs are verified with the exact edit distance.

Words are runs of letters and digits, A-Z in lower case, and single characters in scripts
without spaces between words. Items with fewer than five words
are not searched for: they would match ordinary text. Null and empty texts hold nothing;
repeated items and repeated rows are each reported.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import Texts, map_texts, mix, word_runs

CHANGED = 0.2  # share of an item's words that may be edited
LEAST_WORDS = 5
LONGEST_RUN = 4  # words of a shared run that places a window
REPEATS, SAMPLES = 20, 2  # walks, and steps sampled from each for a key
ITEM_BYTES = 8 << 20  # text of benchmark items that one pass over the documents looks for
_WINDOWS = 2048  # windows embedded at a time

MATCHES = "array<struct<item:string, similarity:double, start:long, end:long>>"


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Least edits between ``item`` and any stretch of ``region``, and where that stretch ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = i + 1
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (region != word))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def embed(sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Keys of each word sequence (one row, zeros behind its end): one per repeated random walk."""
    rows = np.arange(len(sequences))[:, None]
    padded = np.concatenate([sequences, np.zeros((len(sequences), 1), dtype=np.uint64)], axis=1)
    walks = mix(np.arange(1, REPEATS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at = np.zeros((len(sequences), REPEATS), dtype=np.int64)
    random = np.random.default_rng(17).random((SAMPLES, REPEATS))
    # The sampled steps spread over the part of the walk that still reads words.
    sampled = (random * 1.9 * lengths[:, None, None]).astype(np.int64)
    keys = np.repeat(mix(lengths.astype(np.uint64) + np.uint64(99))[:, None], REPEATS, axis=1) + walks
    for step in range(int(2 * lengths.max(initial=0))):
        word = padded[rows, at]
        for k in range(SAMPLES):
            keys = np.where(sampled[:, k] == step, mix(keys ^ (word + np.uint64(k + 1))), keys)
        coin = mix(word ^ (walks + np.uint64(step))) >> np.uint64(63)
        at = np.minimum(at + coin.astype(np.int64), lengths[:, None])
    return keys


@dataclass
class ItemIndex:
    """Benchmark items as word hashes, the runs that place windows, and the keys of their walks."""

    names: list[str]
    words: list[np.ndarray]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by run length: hashes in order, item lengths, positions
    keys: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, str | None]]) -> "ItemIndex":
        texts = Texts.of([text for _, text in items]) if items else Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        starts, ends, first = texts.loose_words()
        hashes = texts.hashes(starts, ends)
        kept = [(name, hashes[a:b]) for (name, _), a, b in zip(items, first, first[1:]) if b - a >= LEAST_WORDS]
        names, words = [n for n, _ in kept], [w for _, w in kept]
        runs: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, own in enumerate(words):
            edits = int(CHANGED * len(own))
            size = min(LONGEST_RUN, math.ceil((len(own) - edits) / (edits + 1)))
            runs.setdefault(size, []).append((word_runs(own, size), i))
        tables = {}
        for size, found in runs.items():
            length = np.concatenate([np.full(len(h), len(words[i])) for h, i in found])
            place = np.concatenate([np.arange(len(h)) for h, _ in found])
            # Items of one length that share a run at one place ask for the same window: they count once.
            tables[size] = _distinct(np.concatenate([h for h, _ in found]), length, place)
        keys = np.concatenate([_embedded(words[i : i + _WINDOWS]) for i in range(0, len(words), _WINDOWS)] or [np.zeros((0, REPEATS), np.uint64)])
        order = np.argsort(keys.ravel(), kind="stable")
        return cls(names, words, tables, keys.ravel()[order], order // REPEATS)

    def windows(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(document, start, length) of each item-sized window that shares a run with an item of that size."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for size, (hashes, length, place) in self.runs.items():
            runs = word_runs(words, size)
            low = np.searchsorted(hashes, runs)
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == runs)
            low, many = low[hit], np.searchsorted(hashes, runs[hit], "right") - low[hit]
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            hit = np.repeat(hit, many)
            document = np.searchsorted(first, hit, "right") - 1
            inside = hit + size <= first[document + 1]
            start = np.maximum(hit - place[entry], first[document])
            found.append(np.stack([document, start, length[entry]], axis=1)[inside])
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(document, item, similarity, first word, end) of each item found in each document."""
        windows = self.windows(words, first)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for i in range(0, len(windows), _WINDOWS):
            part = windows[i : i + _WINDOWS]
            cut = [words[s : min(s + n, first[d + 1])] for d, s, n in part]
            keys = _embedded(cut, part[:, 2])
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            pairs = {(int(w), int(item)) for w, r in zip(*np.nonzero(high > low)) for item in self.owners[low[w, r] : high[w, r]]}
            for window, item in sorted(pairs):
                document, start, size = part[window]
                own = self.words[item]
                room = int(CHANGED * len(own))
                if best.get((document, item), (0.0,))[0] == 1.0:
                    continue
                begin, end = max(start - room, first[document]), min(start + size + room, first[document + 1])
                edits, stop = edit_distance(own, words[begin:end])
                if edits <= room:
                    _, back = edit_distance(own[::-1], words[begin : begin + stop][::-1])
                    found = (1 - edits / len(own), int(begin + stop - back), int(begin + stop))
                    best[document, item] = max(best.get((document, item), found), found)
        for (document, item), found in sorted(best.items()):
            yield int(document), item, *found


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different rows of some columns, in order."""
    order = np.lexsort(columns[::-1])
    columns = tuple(column[order] for column in columns)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return tuple(column[new] for column in columns)


def _embedded(sequences: list[np.ndarray], sizes: np.ndarray | None = None) -> np.ndarray:
    lengths = np.array([len(s) for s in sequences], dtype=np.int64) if sizes is None else sizes
    table = np.zeros((len(sequences), int(lengths.max(initial=0))), dtype=np.uint64)
    for row, sequence in zip(table, sequences):
        row[: len(sequence)] = sequence
    return embed(table, lengths)


def item_passes(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> Iterator[ItemIndex]:
    """Indexes over parts of the benchmark of bounded size; a usual benchmark is one part."""
    named = benchmark.select(F.col(key).cast("string").alias("name"), F.col(text).alias("text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / ITEM_BYTES))
    for part in range(parts):
        rows = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).orderBy("name", "text").collect()
        yield ItemIndex.of([(row.name, row.text) for row in rows])


def find_items(docs: DataFrame, index: ItemIndex, keep: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Return ``keep`` with ``matches``: the items found in each document, their similarity and place (code points)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        starts, ends, first = texts.loose_words()
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for document, item, similarity, begin, end in shared.value.matches(texts.hashes(starts, ends), first):
            place = texts.characters(np.array([document] * 2), np.array([starts[begin], ends[end - 1]])).tolist()
            out[document].append({"item": shared.value.names[item], "similarity": similarity, "start": place[0], "end": place[1]})
        fields = [("item", pa.string()), ("similarity", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]
        return {"matches": pa.array(out, pa.list_(pa.struct(fields)))}

    return map_texts(docs, keep, work, f"matches {MATCHES}", text)


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per document and benchmark item found in it; clean documents have none."""
    found = None
    for index in item_passes(benchmark):
        part = find_items(docs, index, {key: key}).select(key, F.inline("matches"))
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; the others stay as they are."""
    for index in item_passes(benchmark):
        docs = find_items(docs, index, {"row": F.struct(*docs.columns)}).where(F.size("matches") == 0).select("row.*")
    return docs
