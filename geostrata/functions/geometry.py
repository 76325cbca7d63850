"""Planar predicates on polygon edge lists, as Spark higher-order functions.

A polygon is an ``array<struct<x1,y1,x2,y2>>`` holding every edge of every ring
(and of every part of a multipolygon). Point-in-polygon is the even-odd rule: an
edge counts for point ``(px, py)`` when ``(y1 > py) <> (y2 > py)`` and ``px`` is
less than the x where the edge crosses the horizontal line through the point.
Holes and extra parts need no special handling under this rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double>"
EDGES_TYPE = f"array<{EDGE_TYPE}>"


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """True when edge ``e`` crosses the ray from ``(px, py)`` towards +x.

    The crossing x is only computed when the edge straddles ``py``, so the
    division never sees a horizontal edge.
    """
    straddles = (e["y1"] > py) != (e["y2"] > py)
    crossing = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return F.when(straddles, px < crossing).otherwise(F.lit(False))


def crossing_count(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges crossing the ray from ``(px, py)``."""
    return F.size(F.filter(edges, lambda e: crosses_ray(e, px, py)))


def within(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd point-in-polygon test; null when any input is null."""
    return crossing_count(edges, px, py) % 2 == 1


def edge_meets_box(e: Column, xmin: Column, xmax: Column, ymin: Column, ymax: Column) -> Column:
    """True when segment ``e`` meets the closed rectangle (separating axes).

    The bounding boxes must overlap, and the four corners must not lie strictly
    on one side of the segment's line.
    """
    boxes = (
        (F.greatest(e["x1"], e["x2"]) >= xmin)
        & (F.least(e["x1"], e["x2"]) <= xmax)
        & (F.greatest(e["y1"], e["y2"]) >= ymin)
        & (F.least(e["y1"], e["y2"]) <= ymax)
    )
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]

    def side(x: Column, y: Column) -> Column:
        return dx * (y - e["y1"]) - dy * (x - e["x1"])

    corners = [side(xmin, ymin), side(xmin, ymax), side(xmax, ymin), side(xmax, ymax)]
    all_pos = corners[0] > 0
    all_neg = corners[0] < 0
    for c in corners[1:]:
        all_pos = all_pos & (c > 0)
        all_neg = all_neg & (c < 0)
    return boxes & ~all_pos & ~all_neg


def band_edges(edges: Column, ymin: Column, ymax: Column) -> Column:
    """Edges whose y-range meets the band ``[ymin, ymax]``.

    For any point or rectangle inside the band, edges outside it can neither
    cross the point's ray nor meet the rectangle, so tests on the band's edges
    give the same answer as tests on all edges.
    """
    return F.filter(
        edges,
        lambda e: (F.greatest(e["y1"], e["y2"]) >= ymin) & (F.least(e["y1"], e["y2"]) <= ymax),
    )


def ray_edges(edges: Column, xmin: Column) -> Column:
    """Edges that can cross a +x ray starting at or right of ``xmin``."""
    return F.filter(edges, lambda e: F.greatest(e["x1"], e["x2"]) >= xmin)


def edges_bbox(edges: Column) -> dict[str, Column]:
    """Bounding box of an edge list."""
    xs = F.concat(F.transform(edges, lambda e: e["x1"]), F.transform(edges, lambda e: e["x2"]))
    ys = F.concat(F.transform(edges, lambda e: e["y1"]), F.transform(edges, lambda e: e["y2"]))
    return {
        "xmin": F.array_min(xs),
        "xmax": F.array_max(xs),
        "ymin": F.array_min(ys),
        "ymax": F.array_max(ys),
    }
