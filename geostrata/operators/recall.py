"""A check of zone covers by a join that doesn't use them.

Zones are listed in every cell of a coarse grid that their bounding box touches, and each
point is tested against the outlines of all zones of its coarse cell. The cover is asked
only afterwards, whether it has the point's cell for each zone found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.functions.geohash import cell_x, cell_y
from geostrata.functions.geometry import edges_bbox, within
from geostrata.operators.broadcast import broadcast_if_small
from geostrata.operators.cell_join import join_on_cell

_COARSE = 25  # bits; about five kilometres


def zones_by_box(shapes: DataFrame) -> DataFrame:
    """``gx, gy, zones``: the features (id and edges) whose bounding box touches each coarse cell."""
    box = edges_bbox(F.col("edges"))
    boxed = shapes.select("feature_id", "edges", *(
        cell(box[side], _COARSE).alias(name) for cell, side, name in
        ((cell_x, "xmin", "x1"), (cell_x, "xmax", "x2"), (cell_y, "ymin", "y1"), (cell_y, "ymax", "y2"))))
    columns = boxed.select("feature_id", "edges", "y1", "y2", F.explode(F.sequence("x1", "x2")).alias("gx"))
    cells = columns.select("feature_id", "edges", "gx", F.explode(F.sequence("y1", "y2")).alias("gy"))
    return cells.groupBy("gx", "gy").agg(F.collect_list(F.struct("feature_id", "edges")).alias("zones"))


def recall(points: DataFrame, shapes: DataFrame, cover: DataFrame) -> DataFrame:
    """One row: ``valid_rows``, ``inside_rows`` (in a zone), ``missed_rows`` (in a zone whose cover lacks the cell), ``missed_share``.

    ``points`` have ``lon, lat, geohash``; each row counts once.
    """
    placed = points.select("lon", "lat", "geohash", cell_x("lon", _COARSE).alias("gx"), cell_y("lat", _COARSE).alias("gy"))
    near = placed.join(broadcast_if_small(zones_by_box(shapes)), ["gx", "gy"], "left")
    inside = F.transform(F.filter("zones", lambda z: within(F.col("lon"), F.col("lat"), z["edges"])), lambda z: z["feature_id"])
    found = near.select("geohash", F.coalesce(inside, F.array().cast("array<bigint>")).alias("inside"))
    covered = cover.groupBy("geohash").agg(F.collect_set("feature_id").alias("covered"))
    rows = join_on_cell(found, covered, "left")
    missed = F.size(F.array_except("inside", F.coalesce("covered", F.array().cast("array<bigint>")))) > 0
    return rows.agg(
        F.count(F.lit(1)).alias("valid_rows"), F.count(F.when(F.size("inside") > 0, 1)).alias("inside_rows"),
        F.count(F.when(missed, 1)).alias("missed_rows"),
    ).select("*", F.when(F.col("valid_rows") > 0, F.col("missed_rows") / F.col("valid_rows")).alias("missed_share"))
