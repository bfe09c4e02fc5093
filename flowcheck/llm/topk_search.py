"""Exact top-k search by integer inner product, with a three-phase uniform threshold.

Vectors lie in blocks of bounded size, and a block's components in a few lists (segments of
the dimensions), each of which knows only its part of a score.

1. Every block reports its best scores for each query.
2. The k-th best of all reported scores is a safe cutoff: at least k candidates reach it.
   It is sent back to the blocks. A candidate that reaches it must reach the cutoff's equal
   share in at least one list, so each list gives just the entries that do.
3. For these entries the parts still missing from the other lists are added, which gives
   exact scores; those below the cutoff go, and the best k are ranked.

Vectors that are null or hold null or non-finite components take no part. Only vectors of
equal length are compared; empty vectors score 0 with each other. Ties go to the smaller id.
A query never finds rows with its own id; of queries that repeat an id, the smallest vector counts.
Components beyond 2**31 after scaling are held at that bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcheck.llm.storage import settled

QUERY_BLOCK, BLOCK = 8192, 4096
SLICE = 512  # queries of a block that are scored at a time
LISTS = 4
SCALE = 64
_BOUND = 2.0**31


def blocks(vectors: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """Pack valid vectors, scaled and rounded down, into rows of up to ``size`` of equal length."""
    plain = vectors.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).where(F.col(key).isNotNull() & F.col(vector).isNotNull())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1)).to_numpy()
            for width in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == width))
                rows = own.column(1).flatten().to_numpy(zero_copy_only=False).reshape(own.num_rows, width)
                finite = np.isfinite(rows).all(1)
                rows = np.clip(np.floor(rows[finite] * SCALE), -_BOUND, _BOUND - 1)
                ids = own.column(0).to_numpy()[finite]
                kind = np.min_scalar_type(-int(np.abs(rows).max(initial=0)) - 1)  # the narrowest signed type
                for i in range(0, len(ids), size):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([width]), pa.array([ids[i : i + size].tobytes()]), pa.array([rows[i : i + size].astype(kind).tobytes()])],
                        names=["width", "ids", "values"],
                    )

    # Dealt out evenly, so that a block is full however the table's files are cut.
    dealt = plain.repartition(max(1, math.ceil(plain.count() / size)))
    return dealt.mapInArrow(pack, "width long, ids binary, values binary")


def _unpack(ids: bytes, values: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, dtype=np.int64)
    kind = f"i{len(values) // max(len(own) * width, 1) or 1}"
    return own, np.frombuffer(values, dtype=kind).reshape(len(own), width)


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Each list's part of all scores, exact: in float as long as every sum fits, else in whole numbers."""
    top = float(max(np.abs(queries.astype(float)).max(initial=0), np.abs(candidates.astype(float)).max(initial=0)))
    fits = top * top * max(queries.shape[1], 1)
    kind = np.float32 if fits < 1 << 24 else np.float64 if fits < 1 << 53 else np.int64
    edges = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T for a, b in zip(edges, edges[1:])]


def _slices(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Query ids, candidate ids and partial scores of a meeting, for a bounded number of queries at a time."""
    asked, wanted = _unpack(row["query_ids"], row["query_values"], row["width"])
    ids, rows = _unpack(row["ids"], row["values"], row["width"])
    for i in range(0, len(asked), SLICE):
        yield asked[i : i + SLICE], ids, _partial_scores(wanted[i : i + SLICE], rows)


def _best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, ties to the smaller id."""
    if len(score) > k:
        least = np.partition(score, len(score) - k)[len(score) - k]
        sure, tied = np.flatnonzero(score > least), np.flatnonzero(score == least)
        tied = tied[np.argsort(ids[tied], kind="stable")][: k - len(sure)]
        return np.concatenate([sure, tied])
    return np.arange(len(score))


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Return (query_id, rank, ``key``, score): the ``k`` best rows of ``vectors`` for every row of ``queries``.

    Every block of queries meets every block of vectors once per phase, each meeting a task of its own.
    Vectors travel once per block of queries, so these blocks are large.
    """
    queries = queries.groupBy(key).agg(F.min(vector).alias(vector))
    held = settled(blocks(vectors, key, vector, BLOCK).withColumn("block", F.monotonically_increasing_id()))
    asked = blocks(queries, key, vector, QUERY_BLOCK).withColumn("query_block", F.monotonically_increasing_id())
    asked = settled(asked.select("query_block", "width", F.col("ids").alias("query_ids"), F.col("values").alias("query_values")))
    # A stated query set against all rows, block by block; only block numbers meet here.
    meetings = settled(asked.select("query_block", "width").join(held.select("block", "width"), "width").drop("width"))
    tasks = max(1, meetings.count())

    def meet(found: DataFrame) -> DataFrame:
        return found.join(asked.drop("width"), "query_block").join(held, "block").repartition(tasks)

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            out_id, out_score = [], []
            for asked_ids, ids, parts in _slices(row):
                total = sum(parts)
                for i, own in enumerate(asked_ids):
                    others = total[i][ids != own]
                    top = np.partition(others, len(others) - k)[-k:] if len(others) > k else others
                    out_id.append(np.full(len(top), own))
                    out_score.append(top.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(sum(map(len, out_id)), row["query_block"])), pa.array(np.concatenate(out_id)), pa.array(np.concatenate(out_score))],
                names=["query_block", "query_id", "score"],
            )

    first = meet(meetings).mapInArrow(local_lists, "query_block long, query_id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc()))
    cutoffs = first.withColumn("place", order).where(F.col("place") == k)
    # One row per block of queries, at most QUERY_BLOCK cutoffs in it.
    sent = settled(cutoffs.groupBy("query_block").agg(F.map_from_entries(F.collect_set(F.struct("query_id", "score"))).alias("cutoffs")))

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            cutoff = dict(row["cutoffs"] or [])
            out = [[np.zeros(0, dtype=np.int64)] * 3]
            for asked_ids, ids, parts in _slices(row):
                for i, own in enumerate(asked_ids):
                    least = cutoff.get(int(own))
                    if least is None:
                        entries = np.flatnonzero(ids != own)
                    else:
                        reached = np.logical_or.reduce([part[i] >= least / LISTS for part in parts])
                        entries = np.flatnonzero(reached & (ids != own))
                    score = sum(part[i][entries] for part in parts).astype(np.int64)
                    if least is not None:
                        entries, score = entries[score >= least], score[score >= least]
                    best = _best(score, ids[entries], k)
                    out.append([np.full(len(best), own), ids[entries][best], score[best]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["query_id", "found", "score"])

    second = meet(meetings.join(sent, "query_block", "left")).mapInArrow(sufficient, "query_id long, found long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "found"))
    return second.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")

