import itertools
import random
from fractions import Fraction

import pytest

from footfall.operators.spatial import with_containing_shapes
from footfall.runtime import create_local_dataframe


def make_box_ring(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def locate_points(spark, shapes, points, cell_size=(1.0, 0.5)):
    shape_rows = [
        (name, [[{"x": x, "y": y} for x, y in ring] for ring in rings])
        for name, rings in shapes.items()
    ]
    result_df = with_containing_shapes(
        create_local_dataframe(spark, points, "east double, north double"),
        create_local_dataframe(
            spark,
            shape_rows,
            "name string, rings array<array<struct<x: double, y: double>>>",
        ),
        x="east",
        y="north",
        shape_id="name",
        output="holders",
        cell=cell_size,
    )
    return {(x, y): shape_ids or [] for x, y, shape_ids in result_df.collect()}


def contains_point(rings, x, y):
    """Run an exact-arithmetic point-in-polygon test using the even-odd rule and a ray cast north."""
    x, y, crossings = Fraction(x), Fraction(y), 0
    for (x1, y1), (x2, y2) in (
        sorted(edge) for ring in rings for edge in itertools.pairwise(ring)
    ):
        edge_y = None if x1 == x2 else y1 + (x - x1) * (y2 - y1) / (x2 - x1)
        if x1 <= x <= x2 and min(y1, y2) <= y <= max(y1, y2) and edge_y in (None, y):
            return True
        crossings += x1 <= x < x2 and edge_y > y
    return crossings % 2 == 1


def test_spatial_join_handles_holes_islands_boundaries_and_null_coordinates(spark):
    shapes = {
        "lakeside": [
            make_box_ring(0, 0, 6, 6),
            make_box_ring(1, 1, 2, 2),
            make_box_ring(3, 3, 5, 5),
            make_box_ring(20, 0, 21, 1),
        ],
        "enclave": [make_box_ring(3, 3, 5, 5)],
        "neighbour": [make_box_ring(6, 0, 9, 6)],
        "nothing": [[]],
    }
    expected = {
        (0.5, 1.5): ["lakeside"],
        (1.5, 1.5): [],
        (2, 1.5): ["lakeside"],
        (4, 4): ["enclave"],
        (5, 5): ["enclave", "lakeside"],
        (6, 2): ["lakeside", "neighbour"],
        (7, 6): ["neighbour"],
        (20.5, 0.5): ["lakeside"],
        (15, 0): [],
        (-1, 6): [],
        (1e300, 1): [],
        (None, 1): [],
    }
    assert locate_points(spark, shapes, expected) == expected


@pytest.mark.parametrize(
    "cell, direction", [((1.0, 0.125), 1), ((0.7, 3.0), -1), ((100.0, 100.0), 1)]
)
def test_spatial_join_matches_exact_geometry_for_any_cell_size_and_winding_order(
    spark, cell, direction
):
    rng = random.Random(3)

    def make_random_ring():
        vertices = [
            (rng.randint(-6, 6), rng.randint(-6, 6)) for _ in range(rng.randint(3, 9))
        ]
        return [*vertices, vertices[0]][::direction]

    shapes = {
        f"shape {i}": [make_random_ring() for _ in range(rng.randint(1, 3))][
            ::direction
        ]
        for i in range(6)
    }
    points = [(x / 2, y / 2) for x in range(-14, 15) for y in range(-14, 15)]
    expected = {
        point: [name for name, rings in shapes.items() if contains_point(rings, *point)]
        for point in points
    }
    assert locate_points(spark, shapes, points, cell) == expected
