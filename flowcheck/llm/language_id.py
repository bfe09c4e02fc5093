"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language in Spark; the log-probability matrix has a fixed
number of buckets and one column per language, so it is small enough to broadcast. A task
then scores a chunk of documents at once: every n-gram picks its row of the matrix and the
rows are summed per document.

Texts that are null, empty or without a letter get ``und`` and score 0. With no labelled
row at all, every text gets ``und``. Equal likelihoods go to the first language by name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.texts import Texts, map_texts, sum_by_document, text_chunks

BUCKETS = 1 << 15
SIZES = (2, 3)  # characters in an n-gram
SAMPLE_ROWS = 1500  # labelled documents of each language to learn from, at most about this many
UNKNOWN = "und"

# Lower-case form and letter test of each character of the Basic Multilingual Plane.
_PLANE = [chr(i) for i in range(1 << 16)]
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _PLANE], dtype=np.uint32)
_LETTER = np.array([c.isalpha() for c in _PLANE])


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every n-gram of each size, first character of each document, and which have letters."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    first = texts.character_counts[texts.offsets]
    plain = np.where(codes < len(_LOWER), codes, 0)
    letter = _LETTER[plain]
    for i in np.flatnonzero(codes >= len(_LOWER)):
        letter[i] = chr(codes[i]).isalpha()
    codes = np.where(codes < len(_LOWER), _LOWER[plain], codes)
    codes = np.where(letter, codes, np.uint32(32))  # digits and signs tell nothing: they count as a space
    # Spaces behind each document keep its last n-grams from reading into the next one.
    place = np.arange(len(codes)) + np.repeat(np.arange(len(texts)), np.diff(first)) * max(SIZES)
    padded = np.full(len(codes) + (len(texts) + 1) * max(SIZES), 32, dtype=np.uint32)
    padded[place] = codes
    buckets, rolled = [], np.zeros(len(codes), dtype=np.uint32)
    for n in range(1, max(SIZES) + 1):
        rolled = (rolled + padded[place + n - 1]) * np.uint32(0x9E3779B1)
        if n in SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA77 + 2 * n)
            buckets.append(mixed >> np.uint32(17))
    return np.stack(buckets), first, sum_by_document(letter, first) > 0


def train(docs: DataFrame, language: str = "lang", text: str = "text", key: str = "doc_id", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents of each known language; how common it is, from all of them."""
    labelled = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    sizes = labelled.groupBy("language").count().toPandas().set_index("language")["count"]
    # Languages with more rows than that are thinned out by a hash; all others are taken whole.
    large = [(name, int(rows / n * (1 << 30))) for name, n in sizes.items() if n > rows]
    thinned = docs.sparkSession.createDataFrame(large, f"language {labelled.schema['language'].dataType.simpleString()}, below long")
    drawn = F.pmod(F.xxhash64("key", "text", F.lit(7)), F.lit(1 << 30))
    known = labelled.join(F.broadcast(thinned), "language", "left").where(F.col("below").isNull() | (drawn < F.col("below")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for part, texts in text_chunks(batch.column(1)):
                buckets, first, _ = _grams(texts)
                for i, name in enumerate(names[part]):
                    own = buckets[:, first[i] : first[i + 1]].ravel()
                    counts = totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                    counts += np.bincount(own, minlength=BUCKETS)
        for name, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen], pa.int64())],
                names=["language", "bucket", "n"],
            )

    counted = known.select(F.col("language").cast("string"), "text").mapInArrow(count, "language string, bucket long, n long")
    found = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    sizes.index = sizes.index.map(str)
    languages = sorted(sizes.index)
    column = {name: i for i, name in enumerate(languages)}
    table = np.zeros((BUCKETS, len(languages)))
    table[found["bucket"].to_numpy(dtype=int), found["language"].map(column).to_numpy(dtype=int)] = found["n"]
    prior, counts = sizes[languages].to_numpy(dtype=float), table + 0.1
    return LanguageModel(languages, np.log(counts / counts.sum(0)), np.log(prior / max(prior.sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, keep: dict[str, Column | str], text: str = "text") -> DataFrame:
    """Return ``keep`` with ``lang_pred`` and its probability ``score`` for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        known = shared.value
        buckets, first, letters = _grams(texts)
        if not known.languages:
            return {"lang_pred": pa.array([UNKNOWN] * len(texts)), "score": np.zeros(len(texts))}
        total = known.log_prior + sum(sum_by_document(known.log_probability[b], first) for b in buckets)
        odds = np.exp(total - total.max(1, keepdims=True))
        best = total.argmax(1)
        names = np.where(letters, np.array(known.languages, dtype=object)[best], UNKNOWN)
        return {"lang_pred": pa.array(names, pa.string()), "score": np.where(letters, 1 / odds.sum(1), 0.0)}

    return map_texts(docs, keep, work, "lang_pred string, score double", text)
