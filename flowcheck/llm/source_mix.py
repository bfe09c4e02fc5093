"""Mix sources to target weights, by pivotal dependent rounding of copies per document.

Each source gets a target number of words: its weight's share of all words, at most a fixed
number of times what it has, with the excess shared again among the others. A document's
expected copies are its source's target over the source's size. Whole copies are taken as
they are; the fractions are rounded together: two documents exchange expected words at
random until one of them has a whole number of copies, then the other meets the next
document. Expected words are never lost on the way, so a source ends within one small
document of its target, and each document keeps its expected number of copies.

The rounding is a reduction tree: tasks settle groups of bounded size, each leaving one
unsettled document, and these meet in the next round until one is left per source. Larger
documents are settled first, so what is left at the end is small. Random numbers come from
hashes of the keys, so reruns agree however Spark deals the rows.

Null sources form one source of their own. Null, empty and blank texts have size 0 and are
never taken. Rows that repeat a key are rounded like separate documents.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.llm.storage import settled
from flowcheck.llm.texts import Texts, map_texts

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
NEAR = 0.005  # share of its target by which a source may be off before others make up for it
GROUP = 1000  # about as many documents are settled together, and so many leftovers after that


def word_counts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Return (key, source, size): the number of words of every whole text."""

    def work(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        return {"size": np.diff(texts.words()[2]).astype(np.int64)}

    return map_texts(docs, {"key": key, "source": source}, work, "size long", text)


def targets(sizes: pd.DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> pd.DataFrame:
    """Add each source's target to (source, source_size), given in the order in which weights repeat."""
    size = sizes["source_size"].to_numpy(dtype=float)
    weight = np.resize(np.array(weights), len(size))
    target, free, left = np.zeros(len(size)), np.ones(len(size), dtype=bool), size.sum()
    while free.any():
        share = left * weight / weight[free].sum()
        above = free & (share > most * size)
        if not above.any():
            target[free] = share[free]
            break
        target[above] = most * size[above]
        left -= target[above].sum()
        free &= ~above
    return sizes.assign(target=target)


def settle(part: pd.DataFrame) -> pd.DataFrame:
    """Exchange expected words between documents until at most one has a fraction of a copy.

    ``part`` has sizes, expected fractions between 0 and 1 and a random number per row. If it
    is all that is left of its source (one lot), the last fraction is rounded by its random
    number; where that puts the source visibly off its target (one document is most of it),
    other documents make up for it.
    """
    part = part.sort_values(["size", "draw"], ascending=False, kind="stable")
    size, share, draw = (part[c].astype(float).tolist() for c in ("size", "share", "draw"))

    def put(i: int, words: float) -> bool:
        """Give document ``i`` its expected words; whether a fraction of a copy is left."""
        share[i] = words / size[i]
        if abs(share[i] - round(share[i])) < 1e-9:
            share[i] = float(round(share[i]))
        return 0 < share[i] < 1

    held = None
    for i in range(len(size)):
        if not 0 < share[i] < 1:
            continue
        if held is None:
            held = i
            continue
        mine, other = share[held] * size[held], share[i] * size[i]
        up = min(size[held] - mine, other)  # words that can move to the held document
        down = min(mine, size[i] - other)
        moved = up if draw[i] * (up + down) < down else -down
        open_held, open_next = put(held, mine + moved), put(i, other - moved)
        held = i if open_next else held if open_held else None
    if held is not None and part["lots"].iloc[0] == 1:
        missing = share[held] * size[held]
        share[held] = float(draw[held] < share[held])
        missing -= share[held] * size[held]
        if abs(missing) > NEAR * part["target"].iloc[0]:
            whole = part["whole"].tolist()
            for i in range(len(size)):
                if i != held and size[i]:
                    copies = min(max(whole[i] + share[i] + round(missing / size[i]), 0), MOST_COPIES)
                    missing -= (copies - whole[i] - share[i]) * size[i]
                    share[i] = copies - whole[i]
    return part.assign(share=share)


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    drawn_by: str = "key",
) -> DataFrame:
    """Return ``key``, size, source_size, target, copies and taken (size times copies) of every document.

    Random numbers are hashes of ``drawn_by``: the key, or the field of it that no rerun changes.
    """
    sized = settled(word_counts(docs, key, source, text))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # One row per source: its order decides its weight. Strings sort by code point.
    sources = targets(per_source.orderBy(F.col("source").asc_nulls_last()).toPandas(), weights)
    known = docs.sparkSession.createDataFrame(
        [
            (r.source, int(r.source_size), float(r.target), number, math.ceil(r.documents / GROUP))
            for number, r in enumerate(sources.itertuples())
        ],
        f"source {sized.schema['source'].dataType.simpleString()}, source_size long, target double, number long, lots long",
    )
    rated = sized.join(known, sized.source.eqNullSafe(known.source)).drop("source")
    rate = F.when((F.col("source_size") > 0) & (F.col("size") > 0), F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(rate + 1e-9)
    left = rated.withColumns({
        "whole": whole,
        "share": F.greatest(F.lit(0.0), rate - whole),
        "draw": F.xxhash64(drawn_by, "size") / F.lit(float(1 << 64)) + 0.5,
        "lot": F.pmod(F.xxhash64(drawn_by, F.lit(5)), F.col("lots")),
    })
    schema, done = left.schema, []
    most = max((math.ceil(n / GROUP) for n in sources["documents"]), default=1)
    while True:
        out = settled(left.groupBy("number", "lot").applyInPandas(settle, schema))
        fraction = (F.col("share") > 0) & (F.col("share") < 1)
        done.append(out.where(~fraction))
        if most == 1:
            break
        most = math.ceil(most / GROUP)
        left = out.where(fraction).withColumn("lots", F.ceil(F.col("lots") / GROUP)).withColumn("lot", F.col("lot") % F.col("lots"))
    rounded = functools.reduce(DataFrame.unionByName, done)
    copies = (F.col("whole") + F.col("share")).cast("long")
    return rounded.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
