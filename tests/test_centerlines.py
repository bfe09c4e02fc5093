"""Centerlines of made-up corridors whose true middle is known."""

import json
import math

import pytest

from flowcheck.operators import centerlines


def corridor(width, bend, length=40, points=200):
    """Outline at half the width on both sides of a wave, and the wave itself."""
    middle = [(length * i / points, bend * math.sin(length * i / points / 4)) for i in range(points + 1)]
    slopes = [math.atan(bend / 4 * math.cos(x / 4)) for x, _ in middle]
    left = [(x - width / 2 * math.sin(a), y + width / 2 * math.cos(a)) for (x, y), a in zip(middle, slopes)]
    right = [(x + width / 2 * math.sin(a), y - width / 2 * math.cos(a)) for (x, y), a in zip(middle, slopes)]
    return left + right[::-1], middle


@pytest.mark.parametrize("width,bend", [(0.5, 0), (0.5, 3), (1, 5)])
def test_line_keeps_to_the_middle_from_end_to_end(width, bend):
    outline, middle = corridor(width, bend)
    line, found_width = centerlines.middle_line(outline)
    assert max(min(math.dist(p, m) for m in middle) for p in line) < 0.25 * width
    assert max(min(math.dist(p, m) for p in line) for m in middle) < width
    assert found_width == pytest.approx(width, rel=0.2)


def test_a_plain_box_has_a_straight_line():
    line, width = centerlines.middle_line([(0, 0), (100, 0), (100, 2), (0, 2)])
    assert all(0.5 <= y <= 1.5 for _, y in line) and line[0][0] != line[-1][0]
    assert abs(line[0][0] - line[-1][0]) > 90


def test_only_sound_corridor_polygons_get_a_line(spark, scratch_dir):
    box = [[-110, 50], [-109, 50], [-109, 50.01], [-110, 50.01], [-110, 50]]
    flat, point = [[-110, 50], [-109, 50], [-110, 50], [-110, 50]], [[-110, 50]] * 4
    areas, line = json.dumps({"type": "MultiPolygon", "coordinates": [[box], [flat], [point]]}), json.dumps({"type": "MultiLineString", "coordinates": [box]})
    rows = [
        (1, 0, "corridor", "MultiPolygon", areas, None), (1, 1, "corridor", "MultiLineString", line, None),
        (1, 2, "corridor", None, None, "shape"), (2, 0, "facility", "Point", '{"type": "Point", "coordinates": [1, 2]}', None),
    ]
    features = spark.createDataFrame(rows, "layer_id long, feature_index int, layer_kind string, geometry_type string, geometry string, reason string").selectExpr(
        "*", "'line' AS source_name", "'line_id' AS pipeline_id", "7L AS object_id"
    )
    found = centerlines.derive_centerlines(features, scratch_dir).orderBy("polygon_index").collect()
    assert [(r.layer_id, r.feature_index, r.polygon_index) for r in found] == [(1, 0, 0), (1, 0, 1)]  # a single point has no line
    assert {(r.pipeline_id, r.source_object_id, r.geometry_method) for r in found} == {("line_id", 7, "derived_centerline")}
    assert found[0].length_km == pytest.approx(math.cos(math.radians(50)) * 111.2, rel=0.05)
    assert centerlines.derive_centerlines(features.where("layer_id = 2"), scratch_dir).count() == 0
