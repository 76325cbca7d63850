"""Zone covers: the geohash cells each zone feature touches.

A cell covers a feature when any edge of the feature meets the closed cell
rectangle or the cell centre is inside the feature. The relation is 'Within'
when the centre is inside and no edge meets the cell (every point of the cell is
then inside), else 'Intersects'.

Candidate cells are the bounding-box cells of each feature, generated with
``sequence`` + ``explode`` a row of cells at a time. Each row of cells first
narrows the edge list to the edges crossing its latitude band, so each cell is
tested against a handful of edges rather than the whole outline. The join's
refine step reuses that narrowing: an 'Intersects' cover row keeps only the
edges that can cross the ray of a point in that cell, which gives the same
even-odd parity as the full outline for every point of the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.functions.geohash import cell_bounds, cell_code, cell_width, cell_x, cell_y, check_bits, code_to_geohash
from geostrata.functions.geometry import (
    band_edges,
    crossing_count,
    edge_meets_box,
    edges_bbox,
    ray_edges,
)


def _low_index(v, idx, lo: float, width: float):
    """Step one cell down when ``v`` sits exactly on the lower split of its cell,
    so the neighbouring closed cell that also touches ``v`` is considered."""
    return F.when((F.lit(lo) + idx * F.lit(width) == v) & (idx > 0), idx - 1).otherwise(idx)


def cover_cells(shapes: DataFrame, bits: int = 30) -> DataFrame:
    """Cover rows with cell geometry and refine edges.

    Input: ``feature_id, neighborhood, edges`` (one row per feature).
    Output: ``feature_id, neighborhood, ix, iy, geohash, relation, edges`` where
    ``edges`` holds the refine edges of 'Intersects' rows and is null for
    'Within' rows.
    """
    check_bits(bits)
    w, h = cell_width(bits)
    bb = edges_bbox(F.col("edges"))
    boxed = shapes.select(
        "feature_id", "neighborhood", "edges",
        bb["xmin"].alias("bx"), bb["xmax"].alias("bx2"), bb["ymin"].alias("by"), bb["ymax"].alias("by2"),
    )
    indexed = boxed.select(
        "feature_id", "neighborhood", "edges", "bx", "by",
        cell_x(F.col("bx"), bits).alias("ix_lo"),
        cell_x(F.col("bx2"), bits).alias("ix_hi"),
        cell_y(F.col("by"), bits).alias("iy_lo"),
        cell_y(F.col("by2"), bits).alias("iy_hi"),
    )
    feats = indexed.select(
        "feature_id",
        "neighborhood",
        "edges",
        _low_index(F.col("bx"), F.col("ix_lo"), -180.0, w).alias("ix_lo"),
        "ix_hi",
        _low_index(F.col("by"), F.col("iy_lo"), -90.0, h).alias("iy_lo"),
        "iy_hi",
    )
    rows = feats.select(
        "feature_id", "neighborhood", "ix_lo", "ix_hi", "edges",
        F.explode(F.sequence("iy_lo", "iy_hi")).alias("iy"),
    )
    b = cell_bounds(F.lit(0), F.col("iy"), bits)
    rows = rows.select(
        "feature_id", "neighborhood", "ix_lo", "ix_hi", "iy",
        band_edges(F.col("edges"), b["ymin"], b["ymax"]).alias("band"),
    ).where(F.size("band") > 0)
    # Rows of cells are independent: spread them before the per-cell work.
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    cells = rows.select(
        "feature_id", "neighborhood", "iy", "band",
        F.explode(F.sequence("ix_lo", "ix_hi")).alias("ix"),
    )
    cb = cell_bounds(F.col("ix"), F.col("iy"), bits)
    cx = (cb["xmin"] + cb["xmax"]) / 2
    cy = (cb["ymin"] + cb["ymax"]) / 2
    tested = cells.select(
        "feature_id", "neighborhood", "ix", "iy", "band",
        cb["xmin"].alias("xmin"),
        F.exists("band", lambda e: edge_meets_box(e, cb["xmin"], cb["xmax"], cb["ymin"], cb["ymax"])).alias("meets"),
        (crossing_count(F.col("band"), cx, cy) % 2 == 1).alias("centre_in"),
    ).where(F.col("meets") | F.col("centre_in"))
    within_cell = F.col("centre_in") & ~F.col("meets")
    tested = tested.withColumn("code", cell_code("ix", "iy", bits))
    return tested.select(
        "feature_id",
        "neighborhood",
        "ix",
        "iy",
        code_to_geohash(F.col("code"), bits).alias("geohash"),
        F.when(within_cell, "Within").otherwise("Intersects").alias("relation"),
        F.when(~within_cell, ray_edges(F.col("band"), F.col("xmin"))).alias("edges"),
    )


def zone_cover(shapes: DataFrame, bits: int = 30) -> DataFrame:
    """One row per feature and covering cell: ``feature_id, neighborhood, geohash, relation``."""
    return cover_cells(shapes, bits).select("feature_id", "neighborhood", "geohash", "relation")


def cover_index(shapes: DataFrame, bits: int = 30) -> DataFrame:
    """Cover rows the spatial join probes: cell, feature, relation, refine edges."""
    return cover_cells(shapes, bits).select("geohash", "feature_id", "neighborhood", "relation", "edges")


def cover_flat(cover: DataFrame) -> DataFrame:
    """Name-level cover: one row per (neighborhood, geohash).

    relation is 'Within' when any feature of the name has the cell 'Within';
    ``features`` counts the features of that name covering the cell.
    """
    return cover.groupBy("neighborhood", "geohash").agg(
        F.when(F.max((F.col("relation") == "Within").cast("int")) == 1, "Within")
        .otherwise("Intersects")
        .alias("relation"),
        F.count(F.lit(1)).alias("features"),
    )


def cover_distinct(cover: DataFrame, fraction: float | None = None) -> DataFrame:
    """Distinct covered cells with the number of features each covers (and a rate)."""
    out = cover.groupBy("geohash").agg(F.count(F.lit(1)).alias("features"))
    if fraction is not None:
        out = out.withColumn("rate", F.lit(float(fraction)))
    return out
