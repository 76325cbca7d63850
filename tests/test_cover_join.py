import random

from pyspark.sql import functions as F

from geostrata.functions.geometry import within
from geostrata.operators.cover import cover_index, zone_cover
from geostrata.operators.join import covered_points, spatial_join, with_geohash
from geostrata.plans import common, spatial
from geostrata.sources.zones import zone_shapes

SCHEMA = "feature_id bigint, geometry_type string, coordinates string, properties map<string,string>"


def l_shape(fid, ox, oy):
    """Concave L: union of two rectangles, used as an oracle that shares no formula."""
    v = [(0.005, 0.005), (0.065, 0.005), (0.065, 0.03), (0.03, 0.03), (0.03, 0.065), (0.005, 0.065)]
    ring = ",".join(f"[{ox + x},{oy + y}]" for x, y in v)
    return (fid, "Polygon", f"[[{ring}]]", {"neighborhood": f"L{fid}"})


def in_l(lon, lat, ox, oy):
    x, y = lon - ox, lat - oy
    return (0.005 < x < 0.065 and 0.005 < y < 0.03) or (0.005 < x < 0.03 and 0.005 < y < 0.065)


def test_join_equals_union_of_rectangles(spark):
    origins = [(-74.05 + 0.07 * (k % 3), 40.55 + 0.07 * (k // 3)) for k in range(6)]
    feats = [l_shape(k, ox, oy) for k, (ox, oy) in enumerate(origins)]
    # A tiny zone well inside one cell and an overlapping copy of zone 0.
    feats.append((100, "Polygon", "[[[-73.9001,40.7001],[-73.9,40.7001],[-73.9,40.7002]]]", {"neighborhood": "Dot"}))
    feats.append((101,) + l_shape(0, *origins[0])[1:3] + ({"neighborhood": "L0"},))
    shapes = zone_shapes(spark.createDataFrame(feats, SCHEMA))
    rnd = random.Random(11)
    pts = [(i, -74.05 + rnd.random() * 0.21, 40.55 + rnd.random() * 0.14) for i in range(4000)]
    pts.append((9999, -73.90005, 40.70013))
    df = spark.createDataFrame(pts, "id long, lon double, lat double")
    expected = set()
    for i, lon, lat in pts:
        for k, (ox, oy) in enumerate(origins):
            if in_l(lon, lat, ox, oy):
                expected.add((i, k))
                if k == 0:
                    expected.add((i, 101))
    expected.add((9999, 100))
    for bits in (20, 25, 30, 35):
        got = spatial_join(with_geohash(df, bits), cover_index(shapes, bits)).select("id", "feature_id").collect()
        assert sorted((r.id, r.feature_id) for r in got) == sorted(expected)
    cov = zone_cover(shapes, 30)
    assert cov.where(F.col("feature_id") == 100).count() >= 1


def test_within_cells_hold_only_inside_points(spark, tiny):
    from geostrata.functions.geohash import cell_width
    from geostrata.operators.cover import cover_cells

    shapes = common.shapes(spark, tiny)
    w, h = cell_width(30)
    rnd = random.Random(5)
    offsets = spark.createDataFrame([(rnd.random(), rnd.random()) for _ in range(20)], "u double, v double")
    full = cover_cells(shapes, 30).where(F.col("relation") == "Within").select("feature_id", "ix", "iy")
    assert full.count() > 0
    # Test-only brute force: 20 random points in every 'Within' cell.
    probe = full.crossJoin(offsets).select(
        "feature_id",
        (F.lit(-180.0) + (F.col("ix") + F.col("u")) * F.lit(w)).alias("lon"),
        (F.lit(-90.0) + (F.col("iy") + F.col("v")) * F.lit(h)).alias("lat"),
    )
    bad = probe.join(shapes, "feature_id").where(~within(F.col("lon"), F.col("lat"), F.col("edges")))
    assert bad.count() == 0


def test_spatial_join_equals_brute_force_on_tables(spark, tiny):
    shapes = common.shapes(spark, tiny)
    pts = common.points(spark, tiny, 30)
    fast = spatial.spatial_join(spark, tiny).select("id", "feature_id")
    # Brute force: every valid trip against every feature (test-only cross join).
    brute = pts.crossJoin(F.broadcast(shapes)).where(within(F.col("lon"), F.col("lat"), F.col("edges")))
    brute = brute.select("id", "feature_id")
    assert fast.exceptAll(brute).count() == 0 and brute.exceptAll(fast).count() == 0
    # every inside point's cell is covered
    inside = brute.select("id").distinct()
    covered = covered_points(pts, common.cover(spark, tiny)).select("id").distinct()
    assert inside.subtract(covered).count() == 0


def test_stage_counts_agree_with_queries(spark, tiny):
    s = spatial.stage_counts(spark, tiny).first()
    assert s.matches == spatial.spatial_join(spark, tiny).count()
    assert s.candidate_pairs == spatial.cell_candidates(spark, tiny).count()
    assert s.covered_rows == spatial.cover_semi_join(spark, tiny).count()
    assert s.matched_names == spatial.zone_group_count(spark, tiny).first().groups
    assert s.cover_rows == spatial.zone_cover(spark, tiny).count()
    gap = spatial.cover_vs_zone_gap(spark, tiny).first()
    assert gap.covered_rows == s.covered_rows and gap.inside_rows <= gap.covered_rows


def test_topn_order(spark, tiny):
    top = spatial.zone_trip_topn(spark, tiny).collect()
    counts = sorted(((-r.trips, r.neighborhood) for r in spatial.zone_counts(spark, tiny).collect()))[:10]
    assert [(r.rank, r.neighborhood, r.trips) for r in top] == [(i + 1, n, -c) for i, (c, n) in enumerate(counts)]
