"""Point-in-polygon lookup as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.literals import Sql, literal
from footfall.operators.relational import aggregate_by

# Grid cell width and height in degrees, tuned for counties. Affects performance only, not results.
GRID_CELL_SIZE = (1.0, 0.125)


def with_containing_shapes(
    points: DataFrame,
    shapes: DataFrame,
    *,
    x: str,
    y: str,
    shape_id: str,
    output: str,
    cell: tuple[float, float] = GRID_CELL_SIZE,
) -> DataFrame:
    """Add ``output``, the sorted IDs of the shapes that contain each point; null or empty if there are none.

    A shape contains a point that lies inside an odd number of its ``rings`` (the even-odd rule) or on one
    of their edges. Containment is tested by ray casting: counting the edges crossed by a ray going east
    from the point. Each point is tested only against the edges indexed under its grid cell and remains a
    single row, so the points are not shuffled as long as Spark can broadcast the edge index.
    """
    cross_product = f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
    ray_crosses_edge = f"e.y1 <= {y} and {y} < e.y2 and {cross_product} > 0"
    in_bounding_box = f"e.y1 <= {y} and {y} <= e.y2 and least(e.x1, e.x2) <= {x} and {x} <= greatest(e.x1, e.x2)"
    is_on_edge = f"{in_bounding_box} and {cross_product} = 0"
    has_odd_crossings = "(size(_crossed) - size(array_remove(_crossed, shape))) % 2 = 1"
    return (
        points.selectExpr(
            "*",
            f"{_cell_index(x, cell[0])} as _column",
            f"{_cell_index(y, cell[1])} as _row",
        )
        .join(_build_edge_index(shapes, shape_id, cell), ["_column", "_row"], "left")
        .selectExpr(
            "* except (_column, _row, _edges)",
            f"filter(_edges, e -> {ray_crosses_edge}).shape as _crossed",
            f"filter(_edges, e -> {is_on_edge}).shape as _touched",
        )
        .selectExpr(
            "* except (_crossed, _touched)",
            f"sort_array(array_union(filter(_crossed, shape -> {has_odd_crossings}), _touched)) as {output}",
        )
    )


def _build_edge_index(
    shapes: DataFrame, shape_id: str, cell: tuple[float, float]
) -> DataFrame:
    """Build an index from each grid cell to the edges needed for the boundary and ray-casting tests of its points.

    A ray that starts west of an entire ring crosses it an even number of times, so each edge is indexed
    only from its ring's western bound to its own eastern endpoint. Edges are oriented from bottom to top,
    so adjacent shapes get identical floating-point results along a shared border.
    """
    grid_rows = f"sequence({_cell_index('y1', cell[1])}, {_cell_index('y2', cell[1])})"
    grid_columns = f"sequence({_cell_index('west', cell[0])}, {_cell_index('greatest(x1, x2)', cell[0])})"
    edges = (
        shapes.selectExpr(f"{shape_id} as shape", "explode(rings) as ring")
        .selectExpr("shape", "ring", "array_min(ring.x) as west")
        .selectExpr("*", "posexplode(ring) as (position, a)")
        .selectExpr("shape", "west", "a", "ring[(position + 1) % size(ring)] as b")
        .selectExpr(
            "shape",
            "west",
            "if(a.y <= b.y, a, b) as low",
            "if(a.y <= b.y, b, a) as high",
        )
        .selectExpr(
            "shape",
            "west",
            "low.x as x1",
            "low.y as y1",
            "high.x as x2",
            "high.y as y2",
        )
        .selectExpr("*", f"explode({grid_rows}) as _row")
        .selectExpr("*", f"explode({grid_columns}) as _column")
    )
    index = aggregate_by(
        edges, ["_column", "_row"], _edges="collect_list(struct(shape, x1, y1, x2, y2))"
    )
    # If the index is too large to broadcast, adaptive query execution can split skewed cells with many points,
    # but only if the aggregation finishes in an earlier stage than the join.
    return index.hint("rebalance")


def _cell_index(coordinate: Sql, cell_size: float) -> Sql:
    return f"floor({coordinate} / {literal(float(cell_size))})"
