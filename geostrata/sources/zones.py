"""Zone features (GeoJSON as a reader delivers it) to polygon edge lists.

Input rows: ``feature_id``, ``geometry_type``, ``coordinates`` (the GeoJSON
coordinates array as JSON text) and a ``properties`` map. Polygons and
multipolygons are parsed with ``from_json`` using the nesting of their type;
every ring becomes consecutive vertex pairs plus a closing edge when the ring
is not closed; rings with fewer than three distinct vertices are dropped.
Features that cannot serve as zones are classified with a reason instead of
being silently lost. All of it is column expressions over a small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostrata.functions.geometry import EDGE_TYPE

_RINGS = "array<array<array<double>>>"
_PARTS = f"array<{_RINGS}>"

ZONE_STATUSES = ("bad_type", "bad_coordinates", "no_name", "no_ring", "zone")


def _vertex_ok(v: Column) -> Column:
    return v.isNotNull() & (F.size(v) >= 2) & v[0].isNotNull() & v[1].isNotNull()


def _ring_ok(r: Column) -> Column:
    return r.isNotNull() & F.forall(r, _vertex_ok)


def _ring_edges(r: Column) -> Column:
    """Edges of one ring: consecutive pairs plus last-to-first when open."""
    n = F.size(r)
    pairs = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.struct(
            r[i - 1][0].alias("x1"), r[i - 1][1].alias("y1"), r[i][0].alias("x2"), r[i][1].alias("y2")
        ),
    )
    last = r[n - 1]
    closing = F.array(
        F.struct(last[0].alias("x1"), last[1].alias("y1"), r[0][0].alias("x2"), r[0][1].alias("y2"))
    )
    is_open = (last[0] != r[0][0]) | (last[1] != r[0][1])
    return F.when(is_open, F.concat(pairs, closing)).otherwise(pairs)


def _usable_ring(r: Column) -> Column:
    return F.size(F.array_distinct(F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y"))))) >= 3


def parse_features(features: DataFrame) -> DataFrame:
    """Per feature: status, parts (array of parts of rings), name and counts."""
    gtype = F.col("geometry_type")
    coords = F.col("coordinates")
    parts = (
        F.when(gtype == "Polygon", F.array(F.from_json(coords, _RINGS)))
        .when(gtype == "MultiPolygon", F.from_json(coords, _PARTS))
    )
    name = F.col("properties").getItem("neighborhood")
    df = features.select(
        "feature_id",
        gtype.alias("geometry_type"),
        name.alias("neighborhood"),
        F.col("properties").getItem("borough").alias("borough"),
        parts.alias("raw_parts"),
    )
    parts_ok = F.col("raw_parts").isNotNull() & F.forall(
        "raw_parts", lambda p: p.isNotNull() & F.forall(p, _ring_ok)
    )
    kept = F.transform(F.col("raw_parts"), lambda p: F.filter(p, _usable_ring))
    n_rings = F.aggregate(kept, F.lit(0), lambda acc, p: acc + F.size(p))
    unclosed = F.aggregate(
        F.col("raw_parts"),
        F.lit(0),
        lambda acc, p: acc
        + F.size(
            F.filter(
                p,
                lambda r: (F.size(r) > 0)
                & ((r[F.size(r) - 1][0] != r[0][0]) | (r[F.size(r) - 1][1] != r[0][1])),
            )
        ),
    )
    status = (
        F.when(gtype.isNull() | ~gtype.isin("Polygon", "MultiPolygon"), "bad_type")
        .when(~F.coalesce(parts_ok, F.lit(False)), "bad_coordinates")
        .when(F.col("neighborhood").isNull() | (F.col("neighborhood") == ""), "no_name")
        .when(n_rings == 0, "no_ring")
        .otherwise("zone")
    )
    df = df.withColumn("parts_ok", F.coalesce(parts_ok, F.lit(False)))
    return df.select(
        "feature_id",
        "neighborhood",
        "borough",
        status.alias("status"),
        F.when(F.col("parts_ok"), unclosed).otherwise(F.lit(0)).alias("unclosed_rings"),
        F.when(F.col("parts_ok"), kept).alias("parts"),
        F.when(F.col("parts_ok"), F.size("raw_parts")).alias("n_parts"),
    )


def zone_validation(features: DataFrame) -> DataFrame:
    """One row per feature: ``feature_id, status, unclosed_rings``."""
    return parse_features(features).select("feature_id", "status", "unclosed_rings")


def zone_parts(features: DataFrame) -> DataFrame:
    """One row per usable (feature, part): neighborhood, borough and edge list."""
    parsed = parse_features(features).where(F.col("status") == "zone")
    exploded = parsed.select(
        "feature_id", "neighborhood", "borough", F.posexplode("parts").alias("part", "rings")
    )
    edges = F.flatten(F.transform(F.col("rings"), _ring_edges)).cast(f"array<{EDGE_TYPE}>")
    return exploded.where(F.size("rings") > 0).select(
        "feature_id", F.col("part").cast("int").alias("part"), "neighborhood", "borough", edges.alias("edges")
    )


def zone_shapes(features: DataFrame) -> DataFrame:
    """One row per usable feature with every edge of every ring and part.

    The even-odd rule runs over this single edge list, which is what makes
    holes and multipolygon parts work without special cases.
    """
    parsed = parse_features(features).where(F.col("status") == "zone")
    edges = F.flatten(
        F.transform(F.col("parts"), lambda p: F.flatten(F.transform(p, _ring_edges)))
    ).cast(f"array<{EDGE_TYPE}>")
    return parsed.select(
        "feature_id", "neighborhood", F.col("n_parts").cast("int").alias("parts"), edges.alias("edges")
    )


def zone_quarantine(features: DataFrame) -> DataFrame:
    """Features that are not usable zones, with the reason."""
    return (
        parse_features(features)
        .where(F.col("status") != "zone")
        .select("feature_id", F.col("status").alias("reason"))
    )
