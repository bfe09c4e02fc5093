"""Whole-text work on Arrow batches: byte buffers, words, hashes and sampling.

Per-document operators share one shape: Spark cuts the table into partitions, a task
receives Arrow batches, and numpy works on the UTF-8 bytes of many documents at once.
A batch is cut into chunks of about one megabyte of text, so memory stays bounded
however many rows a batch has; a single document is never cut.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

# White space that ends a word: space, and the control characters 9 to 13.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Word breaks for loose matching: every ASCII character that is no letter or digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _power_tables(length: int, _kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64 and of its inverse, at least ``length`` of each."""
    if "up" not in _kept or len(_kept["up"]) < length:
        size = max(length, CHUNK_BYTES)
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _kept[name] = np.cumprod(factors, dtype=np.uint64)
    return _kept["up"], _kept["down"]


@dataclass
class Texts:
    """Some whole documents of a batch: their UTF-8 bytes end to end, and where each begins."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def of(cls, values: list[str | None]) -> "Texts":
        return next(iter(text_chunks(pa.array(values, pa.string()), 1 << 62)))[1]

    def encoded(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def text(self, i: int) -> str:
        return self.encoded(i).decode("utf-8", "replace")

    def words(self, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte start and end of every word, and the number of the first word of each document."""
        inside = ~breaks[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        begins[edge] = inside[edge]
        ends[edge - 1] = inside[edge - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def loose_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words between ASCII signs, as ``words`` gives them.

        Scripts that put no spaces between words (Chinese, Japanese, Thai, Lao, Khmer, Burmese) have
        a word per character.
        """
        starts, ends, first = self.words(PUNCTUATION)
        lead, second = self.data[:-2], self.data[1:-1]
        alone = (lead >= 0xE3) & (lead <= 0xE9)
        alone |= (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
        alone |= (lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))
        cuts = np.flatnonzero(alone)
        if not len(cuts):
            return starts, ends, first
        # A character of three bytes ends what stands before it, and what stands behind it begins anew.
        inside = ~PUNCTUATION[self.data]
        begins, stops = np.zeros(len(self.data) + 1, dtype=bool), np.zeros(len(self.data) + 1, dtype=bool)
        begins[starts] = stops[ends] = True
        begins[cuts] = stops[cuts + 3] = True
        follows = cuts[(cuts + 3 < len(self.data))] + 3
        begins[follows] |= inside[follows]
        precedes = cuts[cuts > 0]
        stops[precedes] |= inside[precedes - 1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(stops), np.searchsorted(starts, self.offsets)

    @cached_property
    def _sums(self) -> np.ndarray:
        powers, _ = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[ASCII_LOWER[self.data]] * powers[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte range, A-Z as a-z; equal bytes hash alike wherever they stand."""
        _, inverse = _power_tables(len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])

    @cached_property
    def character_counts(self) -> np.ndarray:
        counts = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts

    def characters(self, document: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Byte positions as code-point offsets within their documents."""
        return self.character_counts[position] - self.character_counts[self.offsets[document]]


class Taken:
    """Ranges of one text that are taken; looking one up takes no longer where a text holds many."""

    def __init__(self, ranges: Iterable[tuple[int, int]] = ()) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(ranges):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.add(start, end)

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def add(self, start: int, end: int) -> None:
        """Take one more range, which overlaps none so far."""
        insort(self.starts, start)
        insort(self.ends, end)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + words[i : len(words) - size + 1 + i]
    return mix(total)


def sum_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum rows of ``values`` per document; ``first`` has each document's first row, and the end."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), dtype=np.float64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = np.add.reduceat(values, first[filled], axis=0, dtype=np.float64)
    return out


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[slice, Texts]]:
    """Cut a string column into runs of whole documents of about ``limit`` bytes; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        stop = min(stop, len(column))
        low, high = offsets[start], offsets[stop]
        yield slice(start, stop), Texts(data[low:high], offsets[start : stop + 1] - low)
        start = stop


def map_texts(
    docs: DataFrame,
    keep: dict[str, Column | str],
    work: Callable[[Texts, pa.RecordBatch], dict[str, object]],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Run ``work`` over every whole text; the result has ``keep`` and the columns of ``schema``.

    ``work`` gets a chunk of documents and their kept columns, and returns one value per
    document for each column. Only ``keep`` and the text are read, so further columns of
    the table, whatever their names, play no part.
    """
    kept = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in keep.items()]
    source = docs.select(*kept, F.col(text).cast("string").alias("_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    names = list(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in text_chunks(batch.column("_text")):
                part = batch.slice(rows.start, rows.stop - rows.start).select(names)
                made = work(chunk, part)
                columns = [*part.columns, *(v if isinstance(v, pa.Array) else pa.array(v) for v in made.values())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *made])

    return source.mapInArrow(run, f"{types}, {schema}")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; null ids do not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows (all, if fewer), picked by a hash of ``key``: the same on every run."""
    there = rows.count()
    share = min(1.0, most / max(there, 1))
    return rows if share == 1.0 else rows.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))
