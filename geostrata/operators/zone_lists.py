"""Per-cell zone lists: all candidate features of a cell in one array.

Grouping the (small) cover by cell gives one row per cell holding every
feature that covers it. A broadcast join then attaches the list to each point
without multiplying point rows, and the refine step filters the list. This
answers per-row questions ("is the point in any zone?", "how many candidates?")
while each input row stays one row, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.functions.geometry import within
from geostrata.operators.cell_join import join_on_cell


def cell_zone_lists(cover: DataFrame) -> DataFrame:
    """``geohash, zones`` with zones = array of (feature_id, neighborhood, relation, edges)."""
    return cover.groupBy("geohash").agg(
        F.collect_list(F.struct("feature_id", "neighborhood", "relation", "edges")).alias("zones")
    )


def with_zone_matches(points: DataFrame, cover: DataFrame) -> DataFrame:
    """Add ``candidates`` (features covering the point's cell, 0 if none),
    ``matches`` (array of the features holding the point, null when the cell is
    not covered) and ``n_matches``."""
    joined = join_on_cell(points, cell_zone_lists(cover), "left")
    hit = F.filter(
        F.col("zones"),
        lambda z: (z["relation"] == "Within") | F.coalesce(within(F.col("lon"), F.col("lat"), z["edges"]), F.lit(False)),
    )
    return joined.select(
        *[c for c in points.columns],
        F.coalesce(F.size("zones"), F.lit(0)).alias("candidates"),
        F.transform(hit, lambda z: F.struct(z["feature_id"].alias("feature_id"), z["neighborhood"].alias("neighborhood"))).alias("matches"),
        F.coalesce(F.size(hit), F.lit(0)).alias("n_matches"),
    )
