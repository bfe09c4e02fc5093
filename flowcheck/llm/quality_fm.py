"""Text quality: a factorisation machine over hashed words, structure and metadata.

A document is a sparse vector: one entry per distinct word (its share of the text, under a
square root, in a hashed bucket), one per statistic of the text's structure, and one per
metadata column. The machine adds a weight per entry and an interaction per pair of
entries, with low-rank factors; the identity "half of squared sum minus sum of squares"
makes the pair part linear in the number of entries.

Empty and null texts are scored from their statistics like any other. With labels of one
class only, or none, every score is that class's smoothed rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import PUNCTUATION, SPACE, Texts, map_texts, sum_by_document

BUCKETS = 1 << 14
RANK = 6
EPOCHS = 12
SAMPLE_ROWS = 2500  # labelled documents of each class to learn from, at most about this many

_KINDS = np.zeros((256, 7), dtype=np.float32)  # upper, lower, digit, sign, space, line end, beyond ASCII
for _b in range(256):
    _c = chr(_b)
    _KINDS[_b] = [
        _b < 128 and _c.isupper(), _b < 128 and _c.islower(), _b < 128 and _c.isdigit(),
        PUNCTUATION[_b] and not SPACE[_b], SPACE[_b], _b == 10, _b >= 128,
    ]
STATISTICS = _KINDS.shape[1] + 6


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one per entry
    factors: np.ndarray  # entries x RANK
    centre: np.ndarray  # of the statistics and metadata
    spread: np.ndarray

    def score(self, entries: "Entries") -> np.ndarray:
        """Probability of label 1 for each document."""
        dense = np.clip((entries.dense - self.centre) / self.spread, -4, 4) * 0.5
        v = self.factors[entries.bucket] * entries.value[:, None]
        fixed = self.factors[BUCKETS:]
        total = sum_by_document(v, entries.first) + dense @ fixed
        squares = sum_by_document(v * v, entries.first) + (dense * dense) @ (fixed * fixed)
        linear = sum_by_document(self.weights[entries.bucket] * entries.value, entries.first) + dense @ self.weights[BUCKETS:]
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * (total**2 - squares).sum(1), -30, 30)))


@dataclass
class Entries:
    """Sparse word entries of some documents, end to end, and their dense statistics."""

    bucket: np.ndarray
    value: np.ndarray
    first: np.ndarray
    dense: np.ndarray


def describe(texts: Texts, metadata: np.ndarray) -> Entries:
    """Turn documents into machine entries; ``metadata`` has a row per document."""
    starts, ends, first = texts.words()
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    bucket = (texts.hashes(starts, ends) >> np.uint64(50)).astype(np.int64)
    keys, counts = np.unique(document * BUCKETS + bucket, return_counts=True)
    rows, words = keys // BUCKETS, np.diff(first)
    size = np.maximum(np.diff(texts.offsets), 1)[:, None]
    # Counting bytes by value first makes the character shares one small matrix product.
    histogram = np.stack([np.bincount(texts.data[a:b], minlength=256) for a, b in zip(texts.offsets, texts.offsets[1:])])
    distinct = np.bincount(rows, minlength=len(texts))
    most = np.zeros(len(texts))
    np.maximum.at(most, rows, counts)
    signs = _KINDS[texts.data[ends - 1], 3] if len(ends) else np.zeros(0)
    again = np.append(np.diff(document * BUCKETS + bucket) == 0, False)[: len(bucket)]
    dense = np.column_stack([
        histogram @ _KINDS / size, np.log1p(words), np.log1p(size[:, 0] / np.maximum(words, 1)),
        distinct / np.maximum(words, 1), most / np.maximum(words, 1),
        sum_by_document(signs, first) / np.maximum(words, 1), sum_by_document(again, first) / np.maximum(words, 1), metadata,
    ])
    return Entries(keys % BUCKETS, np.sqrt(counts / np.maximum(words, 1)[rows]), np.searchsorted(rows, np.arange(len(texts) + 1)), dense)


def _metadata(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Metadata on a logarithmic scale; null, not-a-number and negative values count as 0."""
    columns = [np.nan_to_num(batch.column(n).cast(pa.float64()).to_numpy(zero_copy_only=False)) for n in names]
    return np.log1p(np.maximum(np.column_stack(columns), 0)) if names else np.zeros((batch.num_rows, 0))


def _carried(metadata: tuple[str, ...]) -> dict[str, Column | str]:
    return {f"_m{i}": F.col(name).cast("double") for i, name in enumerate(metadata)}


def train(labelled: DataFrame, label: str, metadata: tuple[str, ...] = (), text: str = "text") -> FactorisationMachine:
    """Fit the machine to ``labelled``, whose row count the caller bounds.

    Tasks turn texts into entries, at most ``BUCKETS`` numbers a document; only these reach
    the driver, where mini-batches with adaptive steps fit weights and factors.
    """
    carried = _carried(metadata)
    names = list(carried)

    def entries_of(texts: Texts, batch: pa.RecordBatch) -> dict[str, object]:
        made = describe(texts, _metadata(batch, names))
        cut = [slice(a, b) for a, b in zip(made.first, made.first[1:])]
        return {
            "bucket": pa.array([made.bucket[c].astype(np.int32).tobytes() for c in cut]),
            "value": pa.array([made.value[c].astype(np.float32).tobytes() for c in cut]),
            "dense": pa.array([row.tobytes() for row in made.dense]),
        }

    keep = {"label": F.col(label).cast("double"), "_order": F.xxhash64(text), **carried}
    rows = map_texts(labelled, keep, entries_of, "bucket binary, value binary, dense binary", text).toPandas()
    rows = rows.sort_values(["_order", "label"], kind="stable")  # the same order however Spark dealt the rows
    return _fit(rows, STATISTICS + len(metadata))


def _fit(rows: pd.DataFrame, width: int) -> FactorisationMachine:
    y = rows["label"].to_numpy(dtype=float)
    random = np.random.default_rng(3)
    size = BUCKETS + width
    model = FactorisationMachine(
        float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros(size), random.normal(0, 0.05, (size, RANK)), np.zeros(width), np.ones(width)
    )
    if len(set(y)) < 2:
        model.factors[:] = 0
        return model
    dense = np.stack([np.frombuffer(d) for d in rows["dense"]])
    model.centre, model.spread = dense.mean(0), dense.std(0) + 1e-3
    scaled = np.clip((dense - model.centre) / model.spread, -4, 4) * 0.5
    buckets = [np.frombuffer(b, dtype=np.int32) for b in rows["bucket"]]
    values = [np.frombuffer(b, dtype=np.float32) for b in rows["value"]]
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    fixed = np.arange(BUCKETS, size)
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for part in np.array_split(order, max(1, len(y) // 128)):
            index = np.concatenate([np.concatenate([buckets[i], fixed]) for i in part])
            x = np.concatenate([np.concatenate([values[i], scaled[i]]) for i in part])
            first = np.cumsum([0, *(len(buckets[i]) + width for i in part)])
            row = np.repeat(np.arange(len(part)), np.diff(first))
            v = model.factors[index] * x[:, None]
            total = sum_by_document(v, first)
            score = model.bias + sum_by_document(model.weights[index] * x, first) + 0.5 * (total**2 - sum_by_document(v * v, first)).sum(1)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y[part]) / len(part)
            slope = error[row] * x
            touched, place = np.unique(index, return_inverse=True)
            for kept, seen, gradient in (
                (model.weights, seen_w, slope),
                *((model.factors[:, f], seen_v[:, f], slope * (total[row, f] - v[:, f])) for f in range(RANK)),
            ):
                step = np.bincount(place, gradient) + 1e-5 * kept[touched]
                seen[touched] += step**2
                kept[touched] -= 0.15 * step / np.sqrt(seen[touched])
            model.bias -= 0.1 * error.sum()
    return model


def score(docs: DataFrame, model: FactorisationMachine, keep: dict[str, Column | str], metadata: tuple[str, ...] = (), text: str = "text") -> DataFrame:
    """Return ``keep`` with ``score``, the probability that a document has label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = _carried(metadata)
    names = list(carried)

    def work(texts: Texts, batch: pa.RecordBatch) -> dict[str, object]:
        return {"score": shared.value.score(describe(texts, _metadata(batch, names)))}

    return map_texts(docs, {**keep, **carried}, work, "score double", text).drop(*carried)
