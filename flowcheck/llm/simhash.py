"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes of the
text's word shingles. Two documents are linked if their fingerprints differ in few bits.

Fingerprints that differ in at most d bits share at least 8 - d of their 8 bytes. The
index therefore has an entry for each choice of blocks of byte positions of which one must
be free of differences; pairs that meet there are tallied by shared bytes, must reach the
guaranteed number, and are verified bit by bit. Equal fingerprints count once. Entries with
many fingerprints (large groups of near copies) are not paired up: their members are linked
through bit flips instead, which reaches exactly the same groups with work in proportion
to the number of members.

Null, empty and blank texts have fingerprint zero and are linked like any other. Texts with
fewer words than a shingle are hashed whole. Repeated rows get equal results.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.components import smallest_reachable
from flowcheck.llm.storage import settled
from flowcheck.llm.texts import Texts, map_texts

SEED = 42
PAIRED = 48  # entries with more fingerprints than this are linked by bit flips


def fingerprint(text: bytes, size: int) -> int:
    """SimHash of one text's ``size``-word shingles, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(size, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Return (``key``, bits): the fingerprint of every document as a signed 64-bit number."""

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        data = texts.data.tobytes()
        return {"bits": np.array([fingerprint(data[a:b], shingle) for a, b in zip(texts.offsets, texts.offsets[1:])], dtype=np.int64)}

    return map_texts(docs, {key: key}, work, "bits long", text)


def _entries(nodes: DataFrame, distance: int) -> DataFrame:
    """Index entries: which byte positions, and the bytes there (the others are zero)."""
    blocks = distance + 2 if distance < 7 else 8  # at least two blocks of byte positions are untouched
    cut = [range(8 * i // blocks, 8 * (i + 1) // blocks) for i in range(blocks)]
    masks = [sum(0xFF << 8 * p for block in chosen for p in block) for chosen in combinations(cut, blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    made = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)])
    return nodes.select("bits", "node", F.explode(made).alias("entry")).select("bits", "node", "entry.mask", "entry.value")


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the (bits, node) rows within ``distance`` bits, directly or in steps."""
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints link at 0, 1 or 2 differing bits")
    entries = settled(_entries(nodes, distance))
    sizes = entries.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = settled(entries.join(sizes, ["mask", "value"]))
    few = shared.where(F.col("size") <= PAIRED)
    other = few.select("mask", "value", F.col("bits").alias("bits_b"), F.col("node").alias("b"))
    apart = F.col("bits").bitwiseXOR(F.col("bits_b"))
    alike = sum((apart.bitwiseAND(F.lit(m)) == 0).cast("int") for m in [0xFF << 8 * p for p in range(7)] + [-(1 << 56)])
    pairs = few.join(other, ["mask", "value"]).where((F.col("node") < F.col("b")) & (alike >= 8 - distance) & (F.bit_count(apart) <= distance))
    # Two fingerprints are within two bits exactly if flipping at most one bit in each can make them equal.
    many = shared.where(F.col("size") > PAIRED).select("bits", "node").distinct()
    flips = [F.lit(0)] + [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)] * (distance > 0)
    flipped = many.select("bits", "node", F.explode(F.array(*[f.cast("long") for f in flips])).alias("flip"))
    flipped = flipped.select("node", "flip", F.col("bits").bitwiseXOR(F.col("flip")).alias("met"))
    if distance == 1:  # one of the two must be unflipped
        hubs = flipped.where("flip = 0").select("met", F.col("node").alias("b"))
    else:
        hubs = flipped.groupBy("met").agg(F.min("node").alias("b"))
    hot = flipped.join(hubs, "met").where(F.col("node") != F.col("b"))
    return pairs.select(F.col("node").alias("a"), "b").unionByName(hot.select(F.col("node").alias("a"), "b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key reachable by links."""
    hashed = settled(fingerprints(docs, key, text, shingle))
    nodes = settled(hashed.groupBy("bits").agg(F.min(key).alias("node")).where(F.col("node").isNotNull()))
    found = smallest_reachable(links(nodes, distance))
    classes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return hashed.join(classes, "bits", "left").select(key, digits, "component_id")
