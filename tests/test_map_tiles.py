"""Tiles of map features against a plain test of every tile, in exact fractions."""

import json
import random
from fractions import Fraction

import pytest

from flowcheck.operators import map_tiles


def meets_tile(p, q, west, north, size):
    """Whether the line from p to q has a point in the tile that owns its west and north border."""
    low, high, open_low, open_high = Fraction(0), Fraction(1), False, False
    for a, b, start in ((p[0], q[0], west), (p[1], q[1], north)):
        end, closed = start + size, start + size == 1
        if a == b:
            if not (start <= a < end or (closed and a == end)):
                return False
            continue
        enter, leave = (start - a) / (b - a), (end - a) / (b - a)
        enter_open, leave_open = False, not closed
        if enter > leave:
            enter, leave, enter_open, leave_open = leave, enter, leave_open, enter_open
        if enter > low or (enter == low and enter_open):
            low, open_low = enter, enter_open
        if leave < high or (leave == high and leave_open):
            high, open_high = leave, leave_open
    return low < high or (low == high and not open_low and not open_high)


def is_in_tile(parts, zoom, x, y):
    size = Fraction(1, 2**zoom)
    west, north = x * size, y * size
    for rings, lines in parts:
        exact = [[[Fraction(c) for c in p] for p in line] for line in lines]
        if any(meets_tile(p, q, west, north, size) for line in exact for p, q in zip(line, line[1:] or line)):
            return True
        if rings:
            middle_x, middle_y = west + size / 2, north + size / 2
            crossed = [
                p for line in exact for p, q in zip(line, line[1:])
                if (p[1] > middle_y) != (q[1] > middle_y) and middle_x < p[0] + (q[0] - p[0]) * (middle_y - p[1]) / (q[1] - p[1])
            ]
            if len(crossed) % 2:
                return True
    return False


def made_up_parts(kind, draw):
    """Shapes of level, upright and diagonal lines run along tile borders and through corners; free ones don't."""
    free = draw.random() < 0.5

    def line(positions):
        if free:
            return [[draw.random(), draw.uniform(-0.2, 1.2)] for _ in range(positions)]
        made = [[draw.randrange(17) / 16, draw.randrange(-2, 19) / 16]]
        while len(made) < positions:
            step, (east, south) = draw.randrange(-8, 9) / 16, draw.choice([(1, 0), (0, 1), (1, 1), (1, -1)])
            if 0 <= made[-1][0] + step * east <= 1:
                made.append([made[-1][0] + step * east, made[-1][1] + step * south])
        return made

    def ring():
        made = line(draw.randrange(3, 7))
        return [*made, [made[-1][0], made[0][1]], made[0]]

    if kind == "Point":
        return [([], [line(1)])]
    if kind == "MultiLineString":
        return [([], [line(draw.randrange(2, 6)) for _ in range(2)])]
    return [(rings, rings) for rings in ([ring() for _ in range(draw.randrange(1, 3))] for _ in range(2))]


@pytest.mark.parametrize("kind", ["Point", "MultiLineString", "MultiPolygon"])
def test_tiles_are_those_that_hold_a_point_of_the_feature(kind):
    draw = random.Random(7)
    for _ in range(25):
        parts = made_up_parts(kind, draw)
        found = {tile[:3] for tile in map_tiles.tiles_below(kind, parts, 0, 0, 0, 4)}
        assert found == {(z, x, y) for z in range(5) for x in range(2**z) for y in range(2**z) if is_in_tile(parts, z, x, y)}


def test_inside_of_a_polygon_fills_its_tiles():
    ring = [[0.25, 0.25], [0.5, 0.25], [0.5, 0.5], [0.25, 0.5], [0.25, 0.25]]
    tiles = {tile[:3]: json.loads(tile[3])["coordinates"] for tile in map_tiles.tiles_below("MultiPolygon", [([ring], [ring])], 0, 0, 0, 5)}
    assert sum(zoom == 5 for zoom, _, _ in tiles) == 9 * 9  # the east and south sides lie in the next tiles
    corners = [map_tiles.on_earth(p) for p in ([10 / 32, 10 / 32], [11 / 32, 11 / 32])]
    inner = tiles[5, 10, 10][0][0]
    assert [min(p[0] for p in inner), max(p[0] for p in inner)] == [c[0] for c in corners]
    assert [max(p[1] for p in inner), min(p[1] for p in inner)] == [c[1] for c in corners]
