"""Pack tokenized documents into as few sequences of a fixed length as possible.

A document becomes its token ids and one closing id. Documents longer than a sequence are cut
into whole sequences, counted from their end, so only their first piece can be shorter. How
pieces are combined depends on their lengths alone, and there are no more lengths than tokens in
a sequence, however many documents there are. The plan is made from the number of pieces of each
length, in two steps:

* Dominance reduction. For the longest lengths in turn, look for a set of up to three pieces
  that no other set with that piece can beat: every rival's pieces fit, one by one or joined,
  into the places of this set's pieces, so exchanging them never costs a sequence. Such sets are
  fixed for good, as often as pieces last, and leave a smaller instance.
* Best fit. What is left goes, longest first, into the fullest sequence that has room.

Pieces of one length are interchangeable, so each takes the place that its number among them
gives it. Tasks number their own pieces and the numbers are shifted by the counts of the tasks
before; pieces are never sorted or gathered, and a very common length is dealt out like any other.

Null texts count as empty and give one piece that holds the closing id. Repeated rows and rows
without an id are packed like any others; an empty table gives an empty result. A very long text
is many pieces. Further columns of the table play no part.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from flowcheck.llm.storage import written
from flowcheck.llm.texts import Texts, map_texts

SEQUENCE_TOKENS = 1024
CLOSING_ID = 2

# How byte-level vocabularies cut a text before merging: endings, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Contents = tuple[tuple[int, int], ...]  # (length, how many) of the pieces in a sequence, longest first


# ---------------------------------------------------------------------------
# Tokens
# ---------------------------------------------------------------------------

def tokenizer(ranks: bytes, _kept: dict = {}) -> tiktoken.Encoding:
    """The tokenizer of a rank file (one base64 token and its id a line), built once per process."""
    if _kept.get("ranks") != ranks:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _kept.update(ranks=ranks, made=tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={}))
    return _kept["made"]


def cut(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents of these lengths: pieces per document, then start and length of each piece."""
    pieces = np.maximum(-(-lengths // most), 1)
    first = lengths - (pieces - 1) * most
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.where(number == 0, 0, np.repeat(first, pieces) + (number - 1) * most)
    return pieces, start, np.where(number == 0, np.repeat(first, pieces), most)


def pieces(docs: DataFrame, ranks: bytes, keep: dict[str, Column | str], most: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """Return ``keep`` with piece (from 0), start, length and ids (little-endian 32-bit) of each piece of each document.

    ``ranks`` is the content of a rank file. Special tokens written out in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        encode = tokenizer(shared.value).encode_to_numpy
        closing = np.array([CLOSING_ID], dtype=np.uint32)
        documents = [part for i in range(len(texts)) for part in (encode(texts.text(i), disallowed_special=()), closing)]
        lengths = np.array([len(ids) + 1 for ids in documents[::2]], dtype=np.int64)
        count, start, length = cut(lengths, most)
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        ids = pa.Array.from_buffers(
            pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(documents).astype("<u4"))]
        )
        first = np.concatenate([[0], np.cumsum(count)])
        number = np.arange(len(length)) - np.repeat(first[:-1], count)
        columns = {"piece": pa.array(number, pa.int32()), "start": pa.array(start), "length": pa.array(length), "ids": ids.cast(pa.binary())}
        rows = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
        return {"pieces": pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows)}

    schema = "pieces array<struct<piece:int, start:bigint, length:bigint, ids:binary>>"
    return map_texts(docs, keep, work, schema, text).select(*keep, F.inline("pieces"))


# ---------------------------------------------------------------------------
# The plan: which lengths share a sequence
# ---------------------------------------------------------------------------

def dominating_set(left: dict[int, int], sizes: list[int], size: int, most: int) -> tuple[int, ...] | None:
    """The pieces that some best packing puts beside one of ``size``, if dominance settles it.

    ``left`` counts the pieces of each length, ``sizes`` lists the lengths in order. A set beats
    another if each piece of the other, or a group of them, is no longer than a piece of its own.
    """
    room = most - size

    def smallest(many: int, above: int = 0) -> int | None:
        """Total of the ``many`` smallest other pieces longer than ``above``; None if there are fewer."""
        total = 0
        for other in sizes[bisect_right(sizes, above):]:
            take = min(many, left[other] - (other == size))
            total, many = total + take * other, many - take
            if not many:
                return total
        return None

    def largest(limit: int, used: int = 0) -> int | None:
        """Longest other piece within ``limit``, when one of length ``used`` is taken."""
        for other in reversed(sizes[:bisect_right(sizes, limit)]):
            if left[other] > (other == size) + (other == used):
                return other
        return None

    def fits(total: int | None) -> bool:
        return total is not None and total <= room

    beside = largest(room)
    if beside is None:
        return ()
    if beside == room or not fits(smallest(2)):
        return (beside,)
    if fits(smallest(3)):
        return None
    best_pair = max((a + b for a in sizes[:bisect_right(sizes, room)] if (left[a] > (a == size)) and (b := largest(room - a, a))), default=0)
    if beside >= best_pair:
        return (beside,)
    second = largest(room - beside, beside)
    # A rival pair can only win if both its pieces are longer than our second one.
    if second and not fits(smallest(2, above=second)):
        return beside, second
    return None


def fixed_sets(left: dict[int, int], most: int) -> list[tuple[Contents, int]]:
    """Take the dominating sets out of ``left``; returns each with how often it is used."""
    fixed, changed = [], True
    while changed:
        changed = False
        for size in sorted(left, reverse=True):
            while left.get(size):
                beside = dominating_set(left, sorted(left), size, most)
                if beside is None:
                    break
                contents = Counter((size, *beside))
                # Fewer pieces leave fewer rivals, so the set stays the best one while its pieces last.
                times = min(left[length] // many for length, many in contents.items())
                for length, many in contents.items():
                    left[length] -= times * many
                    if not left[length]:
                        del left[length]
                fixed.append((tuple(sorted(contents.items(), reverse=True)), times))
                changed = True
    return fixed


def best_fit(left: dict[int, int], most: int) -> list[tuple[Contents, int]]:
    """Put pieces, longest first, into the fullest sequence with room; like sequences are filled together."""
    open_: dict[int, list[tuple[Contents, int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, contents: Contents, times: int) -> None:
        if times:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((contents, times))

    for size in sorted(left, reverse=True):
        pieces_left = left[size]
        while pieces_left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, contents, times = most, (), -(-pieces_left // (most // size))
            else:
                room = rooms[at]
                contents, times = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            each = room // size
            full = min(times, pieces_left // each)
            put(room - each * size, (*contents, (size, each)), full)
            pieces_left -= full * each
            if full < times and pieces_left:
                put(room - pieces_left * size, (*contents, (size, pieces_left)), 1)
                full, pieces_left = full + 1, 0
            put(room, contents, times - full)
    return [group for groups in open_.values() for group in groups]


def plan(counts: dict[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[Contents, int]]:
    """Contents of the sequences that hold ``counts`` pieces of each length, and how many are alike."""
    left = {size: n for size, n in counts.items() if n}
    return fixed_sets(left, most) + best_fit(left, most)


class Places:
    """The places of a plan: the n-th piece of a length gets a sequence and an offset."""

    def __init__(self, sequences: list[tuple[Contents, int]]) -> None:
        rows, taken, sequence = [], defaultdict(int), 0
        for contents, times in sequences:
            offset = 0
            for size, many in contents:
                rows.append((size, taken[size], sequence, offset, many))
                taken[size] += times * many
                offset += size * many
            sequence += times
        self.rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def of(self, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers."""
        sequence, offset = np.zeros_like(size), np.zeros_like(size)
        for one in np.unique(size):
            low, high = np.searchsorted(self.rows[:, 0], [one, one + 1])
            alike = np.flatnonzero(size == one)
            row = self.rows[low + np.searchsorted(self.rows[low:high, 1], number[alike], "right") - 1]
            place = number[alike] - row[:, 1]
            sequence[alike] = row[:, 2] + place // row[:, 4]
            offset[alike] = row[:, 3] + place % row[:, 4] * one
        return sequence, offset


# ---------------------------------------------------------------------------
# Placing pieces
# ---------------------------------------------------------------------------

def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within this task."""
    task, seen = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        size = batch.column("_size").to_numpy()
        order = np.argsort(size, kind="stable")
        lengths, first, many = np.unique(size[order], return_index=True, return_counts=True)
        number = np.empty(len(size), dtype=np.int64)
        number[order] = np.arange(len(size)) - np.repeat(first, many) + np.repeat([seen[n] for n in lengths.tolist()], many)
        for length, more in zip(lengths.tolist(), many.tolist()):
            seen[length] += more
        columns = [*batch.columns, pa.array(np.full(len(size), task, dtype=np.int32)), pa.array(number)]
        yield pa.RecordBatch.from_arrays(columns, names=["_piece", "_size", "_task", "_number"])


def place(found: DataFrame, length: str = "length", most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return the pieces with ``sequence_id`` and ``offset``, their places in sequences of ``most`` tokens.

    Each length is between 1 and ``most``. Columns of ``found`` with those two names are replaced.
    """
    own = [c for c in found.columns if c not in ("sequence_id", "offset")]
    rows = found.select(F.struct(*own).alias("_piece"), F.col(length).cast("long").alias("_size"))
    schema = StructType([*rows.schema.fields, StructField("_task", IntegerType()), StructField("_number", LongType())])
    rows = written(rows.mapInArrow(_numbered, schema), "pieces")
    counts = written(rows.groupBy("_size", "_task").agg(F.count(F.lit(1)).alias("_many")), "piece_counts")
    total = {r[0]: r[1] for r in counts.groupBy("_size").agg(F.sum("_many")).collect()}  # at most one row per length
    places = found.sparkSession.sparkContext.broadcast(Places(plan(total, most)))
    earlier = Window.partitionBy("_size").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_size", "_task", F.coalesce(F.sum("_many").over(earlier), F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), places.value.of(size.to_numpy(), number.to_numpy()))))

    joined = rows.join(before, ["_size", "_task"]).select("_piece", placed("_size", F.col("_number") + F.col("_before")).alias("_place"))
    return joined.select("_piece.*", "_place.*")


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placed pieces that still have their ``ids``; a sequence is small."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
