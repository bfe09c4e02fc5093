"""Toxicity: a linear-chain conditional random field over words.

Only documents carry labels, so word labels are derived first: a word, or its first
letters, is marked where it keeps to toxic documents more than chance explains. A few clear
occurrences suffice, however many documents there are, so words of a small language or
source are marked too. The field learns from these labelled words; its features are hashed
words, word beginnings, and whether one of them is marked.
Forward-backward then gives each word of each whole text its marginal probability of being
toxic. A document's score grows with the sum of the squared marginals, to which unsure words
add little, and runs of words above one half are reported as spans (code points, end
exclusive).

Null and empty texts, and all texts when there are no toxic labels, get the score of a
document without toxic words and no spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import Texts, map_texts, sum_by_document

BITS = 18
BEGINNINGS = (4, 5)  # bytes of a word's beginning that count as features of their own
SAMPLE_ROWS = (10_000, 1500)  # clean and toxic documents to learn from, at most about this many; many clean ones make few toxic ones tell
FITTED_ROWS = 600  # of these, documents whose words the field is fitted to; all of them tell which words to mark
STEPS = 25
LEAST_DOCUMENTS = 3  # different toxic training documents a marked feature must occur in
SKETCH = 8  # smallest feature hashes by which near copies are known
BY_CHANCE = 1.0  # features that may be marked by chance, on average
STRONGEST = 4  # words that make a document's score
KEEPS_TO = 25.0  # times a marked feature is likelier in toxic documents than in others


@dataclass
class ToxicField:
    bias: float  # log-odds of "toxic" of a word that was never seen
    weights: np.ndarray  # what each hashed feature adds to them
    marked: np.ndarray  # which hashed features keep to toxic documents
    mark: float  # what having a marked feature adds
    transition: np.ndarray  # 2 x 2 factors, from one word's tag to the next one's
    start: np.ndarray
    slope: float  # from the strongest marginals to a document's score
    offset: float

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _marginals(self.log_odds(features), self.transition, self.start, first)[0]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.bias + self.weights[features].sum(1) + self.mark * self.marked[features].any(1)

    def document_score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log(expected + 0.02))))


def _features(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashed features of each word: the word itself, and its beginnings where it is longer."""
    shift = np.uint64(64 - BITS)
    columns = [texts.hashes(starts, ends) >> shift]
    for n in BEGINNINGS:
        begun = texts.hashes(starts, np.minimum(starts + n, ends))
        columns.append((begun * np.uint64(2 * n + 1)) >> shift)
    return np.stack(columns, axis=1).astype(np.int64)


def _messages(emission: np.ndarray, transition: np.ndarray, start: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Normalised forward messages of many chains laid end to end; ``fresh`` marks where one begins.

    A step multiplies by a 2 x 2 matrix. The words are laid out in rows of about the square
    root of their number: all rows find their product together, the products are chained
    row by row, and all rows run again from their true beginnings. The result is that of
    the plain recursion, whatever the lengths of the documents.
    """
    n = len(emission)
    width = int(np.ceil(np.sqrt(n)))
    height = -(-n // width)
    e = np.ones((height * width, 2))
    e[:n] = emission
    new = np.zeros(height * width, dtype=bool)
    new[:n] = fresh
    e, new = e.reshape(height, width, 2).transpose(1, 2, 0).copy(), new.reshape(height, width).T.copy()

    def step(m0, m1, t):
        total = m0 + m1
        a = np.where(new[t], start[0] * total, m0 * transition[0, 0] + m1 * transition[1, 0]) * e[t, 0]
        b = np.where(new[t], start[1] * total, m0 * transition[0, 1] + m1 * transition[1, 1]) * e[t, 1]
        return a, b

    product = [[np.ones(height), np.zeros(height)], [np.zeros(height), np.ones(height)]]
    for t in range(width):
        product = [step(*row, t) for row in product]
        scale = 1 / (product[0][0] + product[0][1] + product[1][0] + product[1][1])
        product = [[a * scale, b * scale] for a, b in product]
    begin = np.empty((2, height))
    state = start
    for row in range(height):
        begin[:, row] = state
        a = state[0] * product[0][0][row] + state[1] * product[1][0][row]
        b = state[0] * product[0][1][row] + state[1] * product[1][1][row]
        state = np.array([a, b]) / (a + b)
    out = np.empty((width, 2, height))
    a, b = begin
    for t in range(width):
        a, b = step(a, b, t)
        scale = 1 / (a + b)
        out[t, 0] = a = a * scale
        out[t, 1] = b = b * scale
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def _marginals(log_odds: np.ndarray, transition: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "toxic" of each word, and the expected transitions summed over all words."""
    n = len(log_odds)
    if not n:
        return np.zeros(0), np.zeros((2, 2))
    emission = np.column_stack([np.ones(n), np.exp(np.clip(log_odds, -25, 25))])
    begins, last = np.zeros(n, dtype=bool), np.zeros(n, dtype=bool)
    begins[first[:-1][np.diff(first) > 0]] = True
    last[first[1:][np.diff(first) > 0] - 1] = True
    forward = _messages(emission, transition, start, begins)
    backward = _messages(emission[::-1], transition.T, np.array([0.5, 0.5]), last[::-1])[::-1]
    joint = forward * backward / emission
    pairs = forward[:-1, :, None] * transition * backward[1:, None, :]
    pairs = pairs[~begins[1:]]
    return joint[:, 1] / joint.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def strongest(probability: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the squares of each document's highest marginals.

    All words together would add up to a toxic text wherever a clean one is long enough.
    """
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((-probability, document))
    rank = np.arange(len(order)) - np.repeat(first[:-1], np.diff(first))
    return sum_by_document(np.where(rank < STRONGEST, probability[order] ** 2, 0.0), first)


def train(labelled: DataFrame, label: str, text: str = "text") -> ToxicField:
    """Derive word labels from document labels, then fit the field to the labelled words.

    The caller bounds the rows of ``labelled``. Their words reach the driver as hashes.
    """

    def hashed(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        starts, ends, first = texts.loose_words()
        features = _features(texts, starts, ends).astype(np.int32)
        return {"features": pa.array([features[a:b].tobytes() for a, b in zip(first, first[1:])])}

    keep = {"label": F.col(label).cast("int"), "_order": F.xxhash64(text)}
    rows = map_texts(labelled, keep, hashed, "features binary", text).toPandas()
    return _fit(rows.sort_values(["_order", "label"], kind="stable"))


def _keeps_to_toxic(seen: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """Features that occur in toxic documents far more often than in clean ones, and not by chance.

    ``seen`` has the clean and toxic documents of each feature. Chance is Fisher's exact test:
    how likely as many toxic documents hold the feature if labels were dealt at random.
    """
    rate = (seen[1] / toxic) / ((seen[0] + 0.25) / clean)
    candidates = np.flatnonzero((seen[1] >= LEAST_DOCUMENTS) & (rate >= KEEPS_TO))
    tested = np.count_nonzero(seen.sum(0) >= LEAST_DOCUMENTS)
    factorial = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, clean + toxic + 1)))])

    def ways(n: int, k: np.ndarray | int) -> np.ndarray:
        return factorial[n] - factorial[k] - factorial[n - k]

    marked = np.zeros(seen.shape[1], dtype=bool)
    pairs, which = np.unique(seen[:, candidates].astype(int), axis=1, return_inverse=True)
    chance = np.zeros(pairs.shape[1])
    for i, (others, own) in enumerate(pairs.T):
        more = np.arange(own, min(own + others, toxic) + 1)
        chance[i] = np.exp(ways(toxic, more) + ways(clean, own + others - more) - ways(clean + toxic, own + others)).sum()
    marked[candidates] = chance[which.ravel()] * tested <= BY_CHANCE
    return marked


def _fit(rows: pd.DataFrame) -> ToxicField:
    none = np.zeros(1 << BITS, dtype=bool)
    field = ToxicField(-4.0, np.zeros(1 << BITS), none, 0.0, np.array([[0.98, 0.02], [0.9, 0.1]]), np.array([0.98, 0.02]), 1.0, -3.0)
    rows = rows.drop_duplicates("features")
    toxic = rows["label"].to_numpy() == 1
    documents = [np.frombuffer(f, dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS)) for f in rows["features"]]
    if not toxic.any() or toxic.all():
        return field
    seen = np.zeros((2, 1 << BITS))
    told, counted = set(), [0, 0]
    for is_toxic, words in zip(toxic.tolist(), documents):
        own = np.unique(words)
        alike = (is_toxic, own[:SKETCH].tobytes())  # near copies share their smallest hashes, and tell no more than one
        if alike not in told:
            told.add(alike)
            counted[is_toxic] += 1
            seen[int(is_toxic), own] += 1
    field.marked = _keeps_to_toxic(seen, *counted)

    even = np.sort(np.concatenate([np.flatnonzero(toxic == c)[: FITTED_ROWS // 2] for c in (False, True)]))
    toxic, documents = toxic[even], [documents[i] for i in even]
    features = np.concatenate(documents).astype(np.int64)
    first = np.cumsum([0, *map(len, documents)])
    bears_mark = field.marked[features].any(1)
    truth = bears_mark & np.repeat(toxic, np.diff(first))
    # Expected and true use of each feature and transition agree at the optimum.
    squares, mark_squares = np.full(1 << BITS, 1e-3), 1e-3
    follows = np.ones(len(truth), dtype=bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    true_pairs = np.bincount(2 * truth[:-1][follows[1:]] + truth[1:][follows[1:]], minlength=4).reshape(2, 2)
    pairs = true_pairs + 1.0
    field.transition = pairs / pairs.sum(1, keepdims=True)
    field.start = pairs.sum(0) / pairs.sum()
    change, pair_squares = np.zeros((2, 2)), np.full((2, 2), 1e-3)  # of the transitions' logarithms, from the shares they begin with
    begun = field.transition
    for _ in range(STEPS):
        probability, expected_pairs = _marginals(field.log_odds(features), field.transition, field.start, first)
        error = truth - probability
        slope = sum(np.bincount(f, error, 1 << BITS) for f in features.T) - 1e-2 * field.weights
        squares += slope**2
        field.weights += 0.9 * slope / np.sqrt(squares)
        slope = error[bears_mark].sum() - 1e-2 * field.mark
        mark_squares += slope**2
        field.mark += 0.9 * slope / np.sqrt(mark_squares)
        slope = true_pairs - expected_pairs - 1e-2 * change
        pair_squares += slope**2
        change += 0.9 * slope / np.sqrt(pair_squares)
        field.transition = begun * np.exp(change)
    expected = np.log(strongest(field.marginals(features, first), first) + 0.02)
    for _ in range(300):  # two numbers, fitted with equal weight for both classes
        error = toxic - 1 / (1 + np.exp(-(field.offset + field.slope * expected)))
        error = np.where(toxic, error / toxic.sum(), error / (~toxic).sum())
        field.offset += error.sum()
        field.slope += (error * expected).sum() * 0.5
    return field


def score(docs: DataFrame, field: ToxicField, keep: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Return ``keep`` with ``score``, the number of toxic spans, and their offsets as ``start:end``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        starts, ends, first = texts.loose_words()
        probability = shared.value.marginals(_features(texts, starts, ends), first)
        hit = np.flatnonzero(probability >= 0.5)
        document = np.searchsorted(first, hit, "right") - 1
        joined = (np.diff(hit, prepend=-9) == 1) & (np.diff(document, prepend=-1) == 0)
        begin = np.flatnonzero(~joined)
        end = np.append(begin[1:], len(hit)) - 1 if len(hit) else begin
        owner = document[begin]
        low = texts.characters(owner, starts[hit[begin]])
        high = texts.characters(owner, ends[hit[end]])
        spans = [[] for _ in range(len(texts))]
        for i, a, b in zip(owner, low, high):
            spans[i].append(f"{a}:{b}")
        return {
            "score": shared.value.document_score(strongest(probability, first)),
            "n_toxic_spans": np.array([len(s) for s in spans], dtype=np.int64),
            "toxic_spans": pa.array([",".join(s) for s in spans], pa.string()),
        }

    return map_texts(docs, keep, work, "score double, n_toxic_spans long, toxic_spans string", text)
