from pyspark.sql import functions as F

from geostrata.functions.geometry import within
from geostrata.sources.zones import zone_parts, zone_shapes, zone_validation

SCHEMA = "feature_id bigint, geometry_type string, coordinates string, properties map<string,string>"

# Made-up zone features for the test: a square with a square hole (ring left
# open), a two-part multipolygon, and unusable features of every kind.
SQUARE_WITH_HOLE = "[[[0,0],[10,0],[10,10],[0,10]],[[3,3],[3,7],[7,7],[7,3],[3,3]]]"
TWO_PARTS = "[[[[20,0],[22,0],[22,2],[20,2],[20,0]]],[[[30,0],[31,0],[31,1],[30,0]]]]"
FEATURES = [
    (1, "Polygon", SQUARE_WITH_HOLE, {"neighborhood": "Holed", "borough": "B"}),
    (2, "MultiPolygon", TWO_PARTS, {"neighborhood": "Twin"}),
    (3, "Point", "[1,2]", {"neighborhood": "Pin"}),
    (4, None, None, {"neighborhood": "Gone"}),
    (5, "Polygon", "not json", {"neighborhood": "Bad"}),
    (6, "Polygon", "[[[[0,0]]]]", {"neighborhood": "Nested"}),
    (7, "Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]", {"borough": "X"}),
    (8, "Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]", {"neighborhood": ""}),
    (9, "Polygon", "[]", {"neighborhood": "Empty"}),
    (10, "Polygon", "[[[0,0],[1,1],[0,0]]]", {"neighborhood": "Sliver"}),
]


def test_statuses(spark):
    df = spark.createDataFrame(FEATURES, SCHEMA)
    got = {r.feature_id: (r.status, r.unclosed_rings) for r in zone_validation(df).collect()}
    assert got == {
        1: ("zone", 1), 2: ("zone", 0), 3: ("bad_type", 0), 4: ("bad_type", 0), 5: ("bad_coordinates", 0),
        6: ("bad_coordinates", 0), 7: ("no_name", 0), 8: ("no_name", 0), 9: ("no_ring", 0), 10: ("no_ring", 0),
    }


def test_parts_and_edges(spark):
    df = spark.createDataFrame(FEATURES, SCHEMA)
    parts = {(r.feature_id, r.part): r for r in zone_parts(df).collect()}
    assert sorted(parts) == [(1, 0), (2, 0), (2, 1)]
    holed = parts[(1, 0)]
    # 4 edges of the open outer ring (closing edge added) + 4 of the closed hole
    assert len(holed.edges) == 8
    assert (holed.edges[3].x1, holed.edges[3].y1, holed.edges[3].x2, holed.edges[3].y2) == (0, 10, 0, 0)
    assert holed.borough == "B" and parts[(2, 0)].borough is None


def test_even_odd_with_hole_and_parts(spark):
    shapes = zone_shapes(spark.createDataFrame(FEATURES, SCHEMA))
    pts = spark.createDataFrame(
        [(1.0, 1.0, 1, True), (5.0, 5.0, 1, False), (11.0, 5.0, 1, False), (21.0, 1.0, 2, True),
         (30.8, 0.5, 2, True), (30.2, 0.8, 2, False), (25.0, 1.0, 2, False)],
        "lon double, lat double, feature_id bigint, expected boolean",
    )
    rows = pts.join(shapes, "feature_id").select(
        "expected", within(F.col("lon"), F.col("lat"), F.col("edges")).alias("inside")
    ).collect()
    assert [r.inside for r in rows] == [r.expected for r in rows]
