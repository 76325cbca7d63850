import random

import pytest
from pyspark.sql import functions as F

from geostrata.functions.geohash import GEOHASH_ALPHABET, check_bits, geohash, with_geohash


def bisect_geohash(lon, lat, bits):
    """Plain bisection, the textbook definition, for comparison."""
    lo_x, hi_x, lo_y, hi_y = -180.0, 180.0, -90.0, 90.0
    code = 0
    for j in range(bits):
        if j % 2 == 0:
            mid = (lo_x + hi_x) / 2
            bit = 1 if lon >= mid else 0
            lo_x, hi_x = (mid, hi_x) if bit else (lo_x, mid)
        else:
            mid = (lo_y + hi_y) / 2
            bit = 1 if lat >= mid else 0
            lo_y, hi_y = (mid, hi_y) if bit else (lo_y, mid)
        code = code * 2 + bit
    return "".join(GEOHASH_ALPHABET[(code >> (bits - 5 * (k + 1))) & 31] for k in range(bits // 5))


def test_published_examples(spark):
    df = spark.createDataFrame(
        [(10.40744, 57.64911), (-122.3959313, 37.7912976), (-5.60302734375, 42.60498046875)], "lon double, lat double"
    )
    assert [r.g for r in with_geohash(df, bits=50, out="g").collect()][0] == "u4pruydqqv"
    assert [r.g for r in with_geohash(df, bits=25, out="g").collect()][1:] == ["9q8yy", "ezs42"]


def test_matches_bisection_and_prefix_law(spark):
    rnd = random.Random(3)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(300)]
    # values exactly on splits and on the range ends
    pts += [(0.0, 0.0), (180.0, 90.0), (-180.0, -90.0), (-73.828125, 40.693359375), (90.0, 45.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for bits in (5, 25, 30, 35):
        got = with_geohash(with_geohash(df, bits=bits, out="g"), bits=bits + 5, out="g5").collect()
        for r in got:
            assert r.g == bisect_geohash(r.lon, r.lat, bits)
            assert r.g5.startswith(r.g)


def test_column_form_equals_staged_form(spark):
    df = spark.createDataFrame([(-73.9, 40.7), (12.5, -33.1)], "lon double, lat double")
    rows = with_geohash(df.withColumn("c", geohash("lon", "lat", 30)), bits=30).collect()
    assert all(r.c == r.geohash for r in rows)


def test_null_and_out_of_range_give_null(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (181.0, 0.0), (0.0, -90.5)], "lon double, lat double")
    assert [r.geohash for r in with_geohash(df).collect()] == [None] * 4


def test_bits_must_be_multiple_of_five():
    for bad in (0, 7, 65, -5):
        with pytest.raises(ValueError):
            check_bits(bad)


def test_short_expression_gives_the_same_cells_in_one_projection(spark):
    rnd = random.Random(5)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(100)]
    pts += [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (180.1, 0.0), (None, 1.0), (1.0, None), (float("nan"), 1.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for bits in (5, 25, 30, 60):
        both = with_geohash(with_geohash(df, bits=bits), bits=bits, out="short", staged=False)
        assert both.where(~F.col("geohash").eqNullSafe(F.col("short"))).count() == 0
    plan = with_geohash(df, staged=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Project") == 1
