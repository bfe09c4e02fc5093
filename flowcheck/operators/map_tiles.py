"""Web-map tiles: published map features cut along the tiles of every zoom.

The spherical Mercator map is the unit square, x from the west and y from the north. A feature is cut
from the whole map down: each tile gets what its parent tile holds, so work follows what is drawn,
not the number of tiles. Every few zooms the pieces are written and dealt out anew, which spreads a
feature that covers much of the map over all tasks.

A tile owns its west and north border; the last tiles also own the map's east and south edge. Lines
run straight on the map between their positions, and the even-odd rule says what is inside a polygon.
Parts off the map are left out; a pole lies about five map heights off it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.sources.commits import commit

# Zooms that are cut between two writes.
STEPS = ((0, 3), (4, 7), (8, 12))
BATCH_CHARACTERS = 16_000_000
ABOUT = "layer_id long, feature_index int, layer_kind string, pipeline_id string, object_id string, geometry_type string"
TILE = f"{ABOUT}, zoom int, tile_x int, tile_y int, geometry string, piece string"

Line = list[list[float]]
# A part of a feature: the rings of an area (none for lines and points), and its lines, or the true border of the area.
Part = tuple[list[Line], list[Line]]


def on_map(position: list[float]) -> list[float]:
    return [(position[0] + 180) / 360, 0.5 - math.asinh(math.tan(math.radians(position[1]))) / (2 * math.pi)]


def on_earth(place: list[float]) -> list[float]:
    """Longitude and latitude, to about a centimetre."""
    return [round(place[0] * 360 - 180, 7), round(math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * place[1])))), 7)]


def parts_of(geometry: dict) -> list[Part]:
    """A point, multi-line or multi-polygon on the map."""
    found = geometry["coordinates"]
    if geometry["type"] == "Point":
        return [([], [[on_map(found)]])]
    if geometry["type"] == "MultiLineString":
        return [([], [[on_map(p) for p in line] for line in found])]
    areas = [[[on_map(p) for p in ring] for ring in polygon] for polygon in found]
    return [(rings, rings) for rings in areas]


def geometry_of(kind: str, parts: list[Part]) -> str:
    """GeoJSON of a piece; what only touches a tile is repeated until it is a valid line or ring."""
    def drawn(line: Line, least: int) -> Line:
        return [on_earth(p) for p in line + line[-1:] * (least - len(line))]

    if kind == "Point":
        made = on_earth(parts[0][1][0][0])
    elif kind == "MultiLineString":
        made = [drawn(line, 2) for _, lines in parts for line in lines]
    else:
        made = [[drawn(ring, 4) for ring in rings] for rings, _ in parts]
    return json.dumps({"type": kind, "coordinates": made})


def cut_line(line: Line, axis: int, bound: float, side: int) -> list[Line]:
    """The pieces of a line on one side of a border (1: above it, -1: below), the border included."""
    within = [side * (p[axis] - bound) >= 0 for p in line]
    if all(within):
        return [line]
    pieces: list[Line] = []
    for i, here in enumerate(within):
        if here and (i == 0 or not within[i - 1]):
            pieces.append([])
        if i and here != within[i - 1]:
            p, q = line[i - 1], line[i]
            if bound not in (p[axis], q[axis]):
                crossing = [0.0, 0.0]
                crossing[axis] = bound
                crossing[1 - axis] = p[1 - axis] + (q[1 - axis] - p[1 - axis]) * (bound - p[axis]) / (q[axis] - p[axis])
                pieces[-1].append(crossing)
        if here:
            pieces[-1].append(line[i])
    return [piece for piece in pieces if piece]


def cut_ring(ring: Line, axis: int, bound: float, side: int) -> Line:
    """A ring cut at a border and closed along it."""
    cut = [p for piece in cut_line(ring, axis, bound, side) for p in piece]
    return cut if not cut or cut[0] == cut[-1] else [*cut, cut[0]]


def is_inside(x: float, y: float, rings: list[Line]) -> bool:
    crossed = 0
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            crossed += (y0 > y) != (y1 > y) and x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)
    return crossed % 2 == 1


def cut_part(part: Part, zoom: int, tile_x: int, tile_y: int) -> Part | None:
    """What a tile holds of a part; None where no point of it lies in the tile."""
    rings, lines = part
    size = 0.5**zoom
    west, north, east, south = tile_x * size, tile_y * size, (tile_x + 1) * size, (tile_y + 1) * size
    for border in ((0, west, 1), (0, east, -1), (1, north, 1), (1, south, -1)):
        lines = [piece for line in lines for piece in cut_line(line, *border)]
        rings = [cut for ring in rings if (cut := cut_ring(ring, *border))]
    # A line that only runs along the east or south border belongs to the neighbour.
    last_x, last_y = (math.inf if end == 1 else end for end in (east, south))
    lines = [
        line for line in lines
        if any(min(p[0], q[0]) < last_x and min(p[1], q[1]) < last_y for p, q in zip(line, line[1:] or line))
    ]
    if lines:
        return rings, lines
    if is_inside((west + east) / 2, (north + south) / 2, rings):
        return [[[west, north], [east, north], [east, south], [west, south], [west, north]]], []
    return None


def tiles_below(kind: str, parts: list[Part], zoom: int, tile_x: int, tile_y: int, last_zoom: int) -> Iterator[tuple]:
    """Zoom, place, geometry and, at the last zoom, the piece itself for a tile and all tiles inside it."""
    waiting = [(zoom, tile_x, tile_y, parts)]
    while waiting:
        zoom, x, y, parts = waiting.pop()
        held = [cut for part in parts if (cut := cut_part(part, zoom, x, y))]
        if not held:
            continue
        yield zoom, x, y, geometry_of(kind, held), json.dumps(held) if zoom == last_zoom else None
        if zoom < last_zoom:
            waiting += [(zoom + 1, 2 * x + east, 2 * y + south, held) for east in (0, 1) for south in (0, 1)]


def _cut(last_zoom: int):
    about = [column.split()[0] for column in ABOUT.split(", ")]
    names = [column.split()[0] for column in TILE.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, characters = [], 0
            for row in batch.itertuples(index=False):
                parts = json.loads(row.piece) if row.piece else parts_of(json.loads(row.geometry))
                head = [getattr(row, name) for name in about]
                for tile in tiles_below(row.geometry_type, parts, row.zoom, row.tile_x, row.tile_y, last_zoom):
                    rows.append((*head, *tile))
                    characters += len(tile[3]) + len(tile[4] or "")
                    if characters > BATCH_CHARACTERS:
                        yield pd.DataFrame(rows, columns=names)
                        rows, characters = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return cut


def _dealt(tiles: DataFrame) -> DataFrame:
    """Tiles spread over all tasks, however few bytes they have: cutting them is what takes time."""
    tasks = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(tasks, "layer_id", "feature_index", "tile_x", "tile_y")


def cut_tiles(features: DataFrame, out_dir: str) -> DataFrame:
    """Every tile of every sound feature (rows of ``map_layers.checked_features``), written by zoom.

    The table ``map_tiles`` is sorted by tile within its zoom folders, so a reader of one view skips
    the rest. Each row keeps the feature's pipeline and source object id.
    """
    def number(value: int | Column, name: str) -> Column:
        return (F.lit(value) if isinstance(value, int) else value).cast("int").alias(name)

    spark = features.sparkSession
    about = [column.split()[0] for column in ABOUT.split(", ")]
    keep = [F.col(c).cast("string").alias(c) if c == "object_id" else F.col(c) for c in about]
    tiles = features.where("reason IS NULL").select(
        *keep, number(0, "zoom"), number(0, "tile_x"), number(0, "tile_y"), "geometry", F.lit(None).cast("string").alias("piece")
    )
    written = None
    for first, last in STEPS:
        if first:
            quarters = F.explode(F.array(*[F.struct(F.lit(e).alias("e"), F.lit(s).alias("s")) for e in (0, 1) for s in (0, 1)])).alias("q")
            tiles = tiles.where(F.col("zoom") == first - 1).select("*", quarters).select(
                *about, number(first, "zoom"), number(F.col("tile_x") * 2 + F.col("q.e"), "tile_x"),
                number(F.col("tile_y") * 2 + F.col("q.s"), "tile_y"), F.lit(None).cast("string").alias("geometry"), "piece",
            )
        tiles = spark.read.parquet(commit(_dealt(tiles).mapInPandas(_cut(last), TILE), f"{out_dir}/tiles_to_zoom_{last}"))
        written = tiles if written is None else written.unionByName(tiles)
    place = ["zoom", "tile_x", "tile_y", "layer_id", "feature_index"]
    ordered = written.drop("piece").withColumn("object_id", F.col("object_id").cast("long")).repartitionByRange(*place).sortWithinPartitions(*place)
    return spark.read.parquet(commit(ordered, f"{out_dir}/map_tiles", by=("zoom",)))


def map_tiles(features: DataFrame, out_dir: str) -> DataFrame:
    """Write the tiles; returns which feature lies in which tile."""
    return cut_tiles(features, out_dir).select("zoom", "tile_x", "tile_y", "layer_id", "feature_index", "pipeline_id")
