"""Centerlines of corridor polygons: derived lines, kept apart from the delivered geometry.

A corridor's outline has two long sides. They are walked together from one end to the other, like
climbing a ladder: the next rung is always the shorter of the two possible ones, and the middles of
the rungs make the line. This takes time in proportion to the outline, however long it is.
"""

from __future__ import annotations

import functools
import json
import math
import statistics

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcheck.operators.map_layers import EARTH_KM
from flowcheck.sources.commits import commit

METHOD = "derived_centerline"
MADE = "array<struct<polygon_index: int, geometry: string, length_km: double, width_km: double>>"
# Positions added to an outline's sides, at most, for each one it has.
ADDED = 30

Place = tuple[float, float]


def sides(outline: list[Place]) -> tuple[list[Place], list[Place]]:
    """The two ways along a closed outline between its far ends, without the closing position."""
    start = max(range(len(outline)), key=lambda i: math.dist(outline[0], outline[i]))
    turned = outline[start:] + outline[:start]
    end = max(range(len(turned)), key=lambda i: math.dist(turned[0], turned[i]))
    return turned[: end + 1], [turned[0], *reversed(turned[end:])]


def with_steps(line: list[Place], step: float) -> list[Place]:
    """The line with positions added so that none are further apart than a step."""
    made = line[:1]
    for (x0, y0), (x1, y1) in zip(line, line[1:]):
        parts = max(1, math.ceil(math.dist((x0, y0), (x1, y1)) / step))
        made += [(x0 + (x1 - x0) * i / parts, y0 + (y1 - y0) * i / parts) for i in range(1, parts + 1)]
    return made


def middle_line(outline: list[Place]) -> tuple[list[Place], float]:
    """The centerline of a closed outline and the usual width across it."""
    around = list(zip(outline, [*outline[1:], outline[0]]))
    length = sum(math.dist(p, q) for p, q in around)
    area = abs(sum(p[0] * q[1] - q[0] * p[1] for p, q in around)) / 2
    # Twice the area over the length around is the width of a long corridor.
    step = max(2 * area / length, length / (ADDED * len(outline)))
    left, right = (with_steps(side, step) for side in sides(outline))
    i = j = 0
    rungs = []
    while i < len(left) - 1 or j < len(right) - 1:
        on_left = math.dist(left[i + 1], right[j]) if i < len(left) - 1 else math.inf
        on_right = math.dist(left[i], right[j + 1]) if j < len(right) - 1 else math.inf
        i, j = (i + 1, j) if on_left <= on_right else (i, j + 1)
        rungs.append((left[i], right[j]))
    widths = [math.dist(p, q) for p, q in rungs]
    # Both ends lie in a corner of the outline, where rungs grow until they reach across.
    first = next((k for k, (here, after) in enumerate(zip(widths, widths[1:])) if after <= here), 0)
    last = len(widths) - next((k for k, (here, after) in enumerate(zip(widths[::-1], widths[-2::-1])) if after <= here), 0)
    if first >= last:
        first, last = 0, len(widths)
    return [((p[0] + q[0]) / 2, (p[1] + q[1]) / 2) for p, q in rungs[first:last]], statistics.median(widths)


def centerlines_of(geometry: str) -> list[dict]:
    """The centerline of each polygon of a multi-polygon; holes are left aside, those of one single position skipped."""
    made = []
    for index, rings in enumerate(json.loads(geometry)["coordinates"]):
        # Kilometres on a plane that touches the Earth at the polygon's middle latitude.
        latitudes = [p[1] for p in rings[0]]
        north = EARTH_KM * math.pi / 180
        east = north * max(math.cos(math.radians((min(latitudes) + max(latitudes)) / 2)), 1e-9)
        outline = [(p[0] * east, p[1] * north) for p in rings[0]]
        outline = [p for p, q in zip(outline, outline[1:]) if p != q]
        if len(outline) < 2:
            continue
        line, width = middle_line(outline)
        drawn = [[round(x / east, 7), round(y / north, 7)] for x, y in (line if len(line) > 1 else line * 2)]
        made.append({
            "polygon_index": index, "geometry": json.dumps({"type": "LineString", "coordinates": drawn}),
            "length_km": sum(math.dist(p, q) for p, q in zip(line, line[1:])), "width_km": width,
        })
    return made


@functools.lru_cache(maxsize=1)
def _centerlines():
    return F.pandas_udf(lambda geometry: pd.Series([centerlines_of(text) for text in geometry], dtype=object), MADE)


def derive_centerlines(features: DataFrame, out_dir: str) -> DataFrame:
    """Write one line per polygon of every sound corridor (rows of ``map_layers.checked_features``).

    ``geometry_method`` says that the line is derived. Its length against its width tells how far the
    polygon is a corridor at all: a round area has a line hardly longer than it is wide.
    """
    polygons = features.where("reason IS NULL AND layer_kind <> 'facility' AND geometry_type = 'MultiPolygon'")
    lines = polygons.select(
        "layer_id", "feature_index", "source_name", "pipeline_id", F.col("object_id").alias("source_object_id"), F.explode(_centerlines()("geometry")).alias("line")
    ).select("layer_id", "feature_index", "line.polygon_index", "source_name", "pipeline_id", "source_object_id",
             F.lit(METHOD).alias("geometry_method"), "line.length_km", "line.width_km", "line.geometry")
    return features.sparkSession.read.parquet(commit(lines, f"{out_dir}/centerlines"))
