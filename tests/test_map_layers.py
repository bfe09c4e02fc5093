"""Map features, key-point distances and page links on made-up layers and pages."""

import json
import math

import pandas as pd
import pytest

from flowcheck.operators import map_layers
from flowcheck.sources.links import discover_file_links

SQUARE = [[0, 0], [0, 1], [1, 1], [0, 0]]


def layer(*geometries, crs="EPSG:4326"):
    features = [{"type": "Feature", "properties": {"OBJECTID_1": i}, "geometry": g} for i, g in enumerate(geometries)]
    return json.dumps({"type": "FeatureCollection", "crs": {"properties": {"name": crs}}, "features": features})


def shape(kind, coordinates):
    return {"type": kind, "coordinates": coordinates}


@pytest.fixture(scope="module")
def checked(spark):
    lines = layer(
        shape("LineString", [[10, 50, 7], [11, 51]]), None, shape("Point", [1, 2]), shape("LineString", [[10, 50]]),
        shape("LineString", []), shape("LineString", [[10, 95], [11, 51]]), shape("Polygon", [SQUARE]), shape("Polygon", [SQUARE[:3]]),
        shape("MultiLineString", [[10, 50], [11, 51]]), shape("MultiPolygon", [[SQUARE], [SQUARE[:3] + [[2, 2]]]]), shape("LineString", [["10", 50], [11, 51]]),
    )
    layers = [
        (1, "line", "corridor", "raw/1.geojson", lines),
        (2, "line", "facility", "raw/2.geojson", layer(shape("Point", [10, 50]), shape("Point", [10, 52]), shape("LineString", SQUARE))),
        (3, "line", "corridor", "raw/3.geojson", lines[:200]),
        (4, "line", "corridor", "raw/4.geojson", layer(shape("Point", [1, 2]), crs="EPSG:3857")),
        (5, "other", "corridor", "raw/5.geojson", layer(crs="urn:ogc:def:crs:EPSG::4326")),
        (6, "other", "corridor", "raw/6.geojson", '{"type": "Feature"}'),
    ]
    table = spark.createDataFrame(layers, "layer_id long, source_name string, layer_kind string, path string, geojson string")
    return map_layers.checked_features(table, spark.createDataFrame([("line", "line_id")], "source_name string, pipeline_id string")).cache()


def test_the_first_rule_that_applies_is_the_reason(checked):
    found = {(r.layer_id, r.feature_index): r.reason for r in checked.collect()}
    reasons = [None, "null_geometry", "geometry_type", "shape", "coordinates", "coordinates", None, "shape", "coordinates", "shape", "coordinates"]
    assert found == {
        **{(1, i): reason for i, reason in enumerate(reasons)},
        (2, 0): None, (2, 1): None, (2, 2): "geometry_type", (3, None): "unreadable", (4, 0): "crs", (6, None): "unreadable",
    }


def test_distances_to_features_of_the_same_pipeline(spark, checked):
    rows = [("line_id", "near", 51.0, 10.0), ("line_id", "north", 53.0, 10.0), ("none", "alone", 51.0, 10.0)]
    places = spark.createDataFrame(rows, "pipeline_id string, key_point_standard string, latitude double, longitude double")
    found = {r.key_point_standard: r for r in map_layers.nearest_features(places, checked).collect()}
    degree = 6371 * math.pi / 180
    assert (found["near"].facility_layer_id, found["near"].facility_index) == (2, 0)  # both are one degree away
    assert found["near"].facility_km == pytest.approx(degree) and found["north"].facility_index == 1
    assert found["near"].corridor_km == pytest.approx(degree * math.cos(math.radians(51)), rel=1e-4)
    assert found["alone"].facility_km is None and found["alone"].corridor_km is None


@pytest.mark.parametrize("html,link", [
    ('<a href="/a/flows.csv">x</a><a href="b.csv">y</a>', "https://oil.example/a/flows.csv"),
    ("<!-- <a href='old.csv'> --><A class=k HREF = 'new.xlsx'>", "https://oil.example/data/new.xlsx"),
    ('<a data-href="shown.csv" href="real.csv">x</a>', "https://oil.example/data/real.csv"),
    ('<a data-href="shown.csv">x</a>', None),
    ('<a href="get?a=1&amp;f=x.xls">x</a>', "https://oil.example/data/get?a=1&f=x.xls"),
    ("<script>'<a href=\"s.csv\">'</script><a href=page.html>", None),
])
def test_first_data_file_of_a_page(spark, html, link):
    pages = spark.createDataFrame([("https://oil.example/data/", html)], "url string, html string")
    assert discover_file_links(pages).first().file_url == link


def test_features_are_judged_in_parts_of_bounded_text():
    rows = pd.DataFrame({"feature": ["a" * 4, None, "b" * 7, "c" * 30, "d"], "place": range(5)})
    parts = [part["place"].tolist() for part in map_layers.parts_by_text(rows, rows["feature"], most=10)]
    assert parts == [[0, 1], [2], [3, 4]]


def test_a_batch_of_several_parts_keeps_every_verdict_in_place(spark):
    line = shape("LineString", [[10 + i / 100_000, 50] for i in range(30_000)])
    layers = spark.createDataFrame([(1, "line", "corridor", "raw/1.geojson", layer(*[line, None] * 6))], "layer_id long, source_name string, layer_kind string, path string, geojson string")
    found = map_layers.checked_features(layers, spark.createDataFrame([("line", "line_id")], "source_name string, pipeline_id string"))
    assert [(r.object_id, r.reason) for r in found.orderBy("feature_index").collect()] == [x for i in range(0, 12, 2) for x in ((i, None), (None, "null_geometry"))]


def test_a_filter_on_the_verdict_does_not_judge_again(spark):
    layers = spark.range(3).selectExpr("id AS layer_id", "'line' AS source_name", "'corridor' AS layer_kind", "'' AS path", "string(id) AS geojson")
    found = map_layers.checked_features(layers, spark.createDataFrame([("line", "line_id")], "source_name string, pipeline_id string"))
    plan = found.where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
