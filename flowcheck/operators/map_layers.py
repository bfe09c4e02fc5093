"""Map layers feature by feature: sound corridors and facilities become tables, the rest is quarantined.

Spark takes a layer file apart into its features; a small helper, run on Arrow batches, judges one
feature's geometry at a time. Reported key-point locations are then measured against the sound
features of their own pipeline.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcheck.operators import publish
from flowcheck.session import AS_OF
from flowcheck.sources.commits import commit
from flowcheck.sources.tables import Inputs

EARTH_KM = 6371.0
# A feature declared as a string keeps its raw JSON text.
LAYER_SCHEMA = "type string, crs struct<properties: struct<name: string>>, features array<string>"
VERDICT = (
    "reason string, geometry_type string, geometry string, object_id bigint, attributes string, "
    "min_longitude double, min_latitude double, max_longitude double, max_latitude double, positions array<struct<longitude: double, latitude: double>>"
)
# Features are judged in parts of about so much text: as Python objects, their positions take many times its size.
PART_CHARACTERS = 2_000_000
# How deep the positions of each geometry type lie in its coordinates.
DEPTH = {"Point": 0, "LineString": 1, "Polygon": 2, "MultiLineString": 2, "MultiPolygon": 3}


def positions_of(coordinates: object, depth: int) -> list[list]:
    """Lists of positions (lines or rings) at ``depth``; ValueError where the nesting or a position is wrong."""
    if depth > 1:
        if not isinstance(coordinates, list):
            raise ValueError("not a list")
        return [part for inner in coordinates for part in positions_of(inner, depth - 1)]
    line = coordinates if depth else [coordinates]
    if not isinstance(line, list):
        raise ValueError("not a list")
    for position in line:
        if not isinstance(position, list) or len(position) < 2 or any(type(x) not in (int, float) for x in position[:2]):
            raise ValueError("not a position")
        if not (abs(position[0]) <= 180 and abs(position[1]) <= 90):
            raise ValueError("not on Earth")
    return [line]


def judge(feature: str | None, kind: str, known_crs: bool) -> tuple:
    """The columns of ``VERDICT`` for one feature's JSON text."""
    import json

    def rejected(reason: str) -> tuple:
        return (reason, *[None] * 9)

    try:
        whole = json.loads(feature or "null")
    except ValueError:
        whole = None
    whole = whole if isinstance(whole, dict) else {}
    geometry = whole.get("geometry")
    if not known_crs:
        return rejected("crs")
    if geometry is None:
        return rejected("null_geometry")
    name = geometry.get("type") if isinstance(geometry, dict) else None
    if name not in (("Point",) if kind == "facility" else ("LineString", "Polygon", "MultiLineString", "MultiPolygon")):
        return rejected("geometry_type")
    coordinates = geometry.get("coordinates")
    try:
        parts = positions_of(coordinates, DEPTH[name])
    except ValueError:
        return rejected("coordinates")
    if not any(parts):
        return rejected("coordinates")
    if name.endswith("LineString") and any(len(line) < 2 for line in parts):
        return rejected("shape")
    if name.endswith("Polygon") and any(len(ring) < 4 or ring[0] != ring[-1] for ring in parts):
        return rejected("shape")
    if name in ("LineString", "Polygon"):
        name, coordinates = f"Multi{name}", [coordinates]
    places = [(float(p[0]), float(p[1])) for part in parts for p in part]
    east, north = zip(*places)
    attributes = whole.get("properties") if isinstance(whole.get("properties"), dict) else {}
    try:
        object_id = int(attributes.get("OBJECTID_1", attributes.get("OBJECTID")))
    except (TypeError, ValueError, OverflowError):
        object_id = None
    made = json.dumps({"type": name, "coordinates": coordinates}, ensure_ascii=False)
    return (None, name, made, object_id, json.dumps(attributes, ensure_ascii=False), min(east), min(north), max(east), max(north), places)


def parts_by_text(rows: pd.DataFrame, text: pd.Series, most: int = PART_CHARACTERS) -> Iterator[pd.DataFrame]:
    """The rows in order, in parts that begin where another ``most`` characters of text are full."""
    full = text.map(lambda value: len(value or "")).cumsum() // most
    for _, part in rows.groupby(full.to_numpy(), sort=False):
        yield part


@functools.lru_cache(maxsize=1)
def _judged():
    names = [part.split()[0] for part in VERDICT.split(", ")[:9]] + ["positions"]

    def verdicts(features: pd.DataFrame) -> pd.DataFrame:
        rows = pd.DataFrame([judge(*row) for row in features.itertuples(index=False)], columns=names)
        rows["positions"] = [
            None if places is None else [{"longitude": x, "latitude": y} for x, y in places] for places in rows["positions"]
        ]
        return rows.astype({"object_id": "Int64", **{c: "float64" for c in names[5:9]}})

    def judged(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = pd.concat(batch, axis=1)
            for part in parts_by_text(features, features.iloc[:, 0]):
                yield verdicts(part)

    # Filters on the verdict would otherwise judge every feature a second time.
    return F.pandas_udf(judged, VERDICT).asNondeterministic()


def checked_features(layers: DataFrame, sources: DataFrame) -> DataFrame:
    """Every feature of every layer with its verdict; a layer that cannot be read gives one row.

    ``feature`` is the delivered JSON text, ``geometry`` that of a sound feature, with single lines
    and polygons promoted to their multi forms.
    """
    parsed = layers.withColumn("_layer", F.from_json("geojson", LAYER_SCHEMA))
    readable = F.coalesce((F.col("_layer.type") == "FeatureCollection") & F.col("_layer.features").isNotNull(), F.lit(False))
    crs = F.col("_layer.crs.properties.name")
    about = ["layer_id", "source_name", "layer_kind", "path"]
    features = parsed.where(readable).select(
        *about, F.coalesce(crs.rlike(r"(?i)\bEPSG:[0-9.]*:?4326\z"), F.lit(True)).alias("known_crs"),
        F.posexplode("_layer.features").alias("feature_index", "feature"),
    )
    judged = features.withColumn("_v", _judged()("feature", "layer_kind", "known_crs")).select(*about, "feature_index", "feature", "_v.*")
    unread = parsed.where(~readable).select(*about, F.lit("unreadable").alias("reason"))
    pipelines = sources.groupBy("source_name").agg(F.min("pipeline_id").alias("pipeline_id"))
    return judged.unionByName(unread, allowMissingColumns=True).join(pipelines, "source_name", "left")


def publish_geometry(inputs: Inputs, out_dir: str) -> DataFrame:
    """Write the map tables; returns verdict, type and bounds of every feature.

    Layers are taken apart once: the tables are cut from the stored verdicts.
    """
    stored = commit(checked_features(inputs.geo_layers, inputs.pipeline_sources), f"{out_dir}/checked_features")
    checked = inputs.spark.read.parquet(stored)
    write_map_tables(checked, out_dir)
    return checked.select(
        "layer_id", "feature_index", "layer_kind", "pipeline_id", "reason", "geometry_type",
        "min_longitude", "min_latitude", "max_longitude", "max_latitude",
    )


def write_map_tables(checked: DataFrame, out_dir: str) -> None:
    """Write sound corridors and facilities, rejected features as delivered, and unreadable layers with their paths."""
    about = ["layer_id", "feature_index", "source_name", "pipeline_id"]
    sound = checked.where("reason IS NULL").select(*about, "layer_kind", "object_id", "geometry_type", "geometry", "attributes")
    commit(sound.where("layer_kind <> 'facility'").drop("layer_kind"), f"{out_dir}/corridors")
    commit(sound.where("layer_kind = 'facility'").drop("layer_kind"), f"{out_dir}/facilities")
    commit(checked.where("reason <> 'unreadable'").select(*about, "layer_kind", "reason", "feature"), f"{out_dir}/quarantined_features")
    commit(checked.where("reason = 'unreadable'").select("layer_id", "source_name", "path", "reason"), f"{out_dir}/unreadable_layers")


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    north = F.pow(F.sin(F.radians(to_latitude - latitude) / 2), 2)
    east = F.pow(F.sin(F.radians(to_longitude - longitude) / 2), 2)
    half = north + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.greatest(half, F.lit(0.0)), F.lit(1.0))))


def nearest_features(locations: DataFrame, features: DataFrame) -> DataFrame:
    """Add to each location its pipeline's nearest facility and the distance to its corridor.

    Each location meets each feature of its pipeline once, and only the smallest distance of a
    feature's positions leaves the row, so the join grows with features, not with positions.
    """
    keys = ["pipeline_id", "key_point_standard", "latitude", "longitude"]
    places = features.where("reason IS NULL AND pipeline_id IS NOT NULL").select("pipeline_id", "layer_kind", "layer_id", "feature_index", "positions")
    met = locations.select(*keys).join(places, "pipeline_id")
    km = F.array_min(F.transform("positions", lambda p: great_circle_km(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"])))
    facility = F.col("layer_kind") == "facility"
    found = met.select(*keys, "layer_kind", "layer_id", "feature_index", km.alias("km")).groupBy(*keys).agg(
        F.min(F.when(facility, F.struct("km", "layer_id", "feature_index"))).alias("f"), F.min(F.when(~facility, F.col("km"))).alias("corridor_km")
    )
    return locations.join(found, keys, "left").select(
        *locations.columns, F.col("f.layer_id").alias("facility_layer_id"), F.col("f.feature_index").alias("facility_index"),
        F.col("f.km").alias("facility_km"), "corridor_km",
    )


def match_key_points(inputs: Inputs, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every reported key-point location with its nearest facility and its distance to the pipeline's corridor."""
    located = publish.flow_table(inputs, as_of).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    locations = located.groupBy("pipeline_id", "key_point_standard", "latitude", "longitude").agg(F.count(F.lit(1)).alias("observations"))
    return nearest_features(locations, checked_features(inputs.geo_layers, inputs.pipeline_sources))
