"""Filter-and-refine spatial join of trip points to zone features.

Filter: an equi-join of each point's geohash with the zone cover — a point can
only be inside a feature whose cover holds its cell. Refine: 'Within' cover rows
accept every point of their cell; 'Intersects' rows run the even-odd ray test on
the few edges kept for that cell. The cover is derived from the fixed zone table
and is broadcast after a size check, so the trip side is never shuffled for the
join and a hot cell costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.functions import geohash as gh
from geostrata.functions.geometry import within
from geostrata.operators.cell_join import join_on_cell


def with_geohash(points: DataFrame, bits: int = 30, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Append the point's ``geohash`` column."""
    return gh.with_geohash(points, lon, lat, bits)


def cell_candidates(points: DataFrame, cover: DataFrame) -> DataFrame:
    """Every (point row, feature) pair whose cover holds the point's cell.

    ``points`` needs ``geohash``; ``cover`` is a cover index
    (``geohash, feature_id, neighborhood, relation, edges``).
    """
    return join_on_cell(points, cover)


def refine(candidates: DataFrame) -> DataFrame:
    """Keep candidate pairs whose point is inside the feature."""
    inside = (F.col("relation") == "Within") | within(F.col("lon"), F.col("lat"), F.col("edges"))
    return candidates.where(inside)


def spatial_join(points: DataFrame, cover: DataFrame) -> DataFrame:
    """(point row, feature) pairs with the point inside the feature."""
    return refine(cell_candidates(points, cover))


def covered_points(points: DataFrame, cover: DataFrame) -> DataFrame:
    """Point rows whose cell is covered by at least one feature (each row once)."""
    cells = cover.select("geohash").distinct()
    return join_on_cell(points, cells, "left_semi")
