"""Reports over a small invented feed, against plain versions of themselves."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.functions.geohash import with_geohash
from geostrata.operators.join import spatial_join
from geostrata.plans import common
from geostrata.sources.tables import read_table
from geostrata.streaming import jobs, reports

START = dt.datetime(2026, 2, 2, 7, 0)


@pytest.fixture(scope="module")
def feed(spark, tiny, tmp_path_factory):
    """Made-up deliveries in five files: repeats in the same and in later files, bad ones before good ones, late ids."""
    draw, rows, old = random.Random(6), [], []
    for file in range(5):
        for i in range(120):
            at = START + dt.timedelta(minutes=4 * file, seconds=i)
            if old and draw.random() < 0.25:
                one = draw.choice(old[-150:])
                if draw.random() < 0.3:
                    one = (one[0], -73.9, 40.7, 1.0)  # valid after a bad delivery, or elsewhere
            else:
                one = (file * 1000 + i - (900 if draw.random() < 0.1 else 0), draw.choice([None, *[draw.uniform(-74.0, -73.75)] * 8]),
                       draw.uniform(40.6, 40.85), draw.choice([None, *[draw.uniform(0, 20)] * 8]))
            old.append(one)
            rows.append((*one, at, file))
    folder = str(tmp_path_factory.mktemp("feed"))
    draw.shuffle(rows)
    schema = "id long, lon double, lat double, Trip_distance double, arrived_at timestamp, feed_file int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/trip_feed.parquet")
    read_table(spark, tiny, "neighborhoods").write.parquet(f"{folder}/neighborhoods.parquet")
    return folder


def _kept(spark, feed, f):
    cells = common.cover(spark, feed).select("geohash").distinct()
    valid = with_geohash(read_table(spark, feed, "trip_feed").where("id is not null and lon is not null and lat is not null"))
    return valid.where(hash_coin(F.col("id"), 7) < f).join(cells, "geohash", "left_semi")


def test_validation_report_calls_the_earliest_delivery_ok(spark, feed):
    seen, want = set(), Counter()
    for r in read_table(spark, feed, "trip_feed").orderBy("arrived_at").collect():
        bad = "null_point" if r.lon is None or r.lat is None else "null_distance" if r.Trip_distance is None else None
        want[r.feed_file, bad or ("redelivery" if r.id in seen else "ok")] += 1
        seen.add(r.id)
    assert {(r.feed_file, r.status): r.rows for r in jobs.feed_validation_report(spark, feed).collect()} == want


def test_first_deliveries_are_the_earliest_valid_ones(spark, feed):
    rows = {r.deliveries: r for r in reports.stream_dedup_estimate(spark, feed, 0.7).collect()}
    every = jobs.stream_stratified_estimate(spark, feed, 0.7).first()
    assert rows["all"].est_total == every.est_total and rows["all"].rows == _kept(spark, feed, 0.7).count()
    first, cells = {}, {r.geohash for r in common.cover(spark, feed).select("geohash").distinct().collect()}
    drawn = with_geohash(read_table(spark, feed, "trip_feed").where("lon is not null")).where(hash_coin(F.col("id"), 7) < 0.7)
    last = {}
    for r in drawn.orderBy("arrived_at").collect():
        assert r.id not in last or r.arrived_at - last[r.id] < dt.timedelta(minutes=21)
        first.setdefault(r.id, r)
        last[r.id] = first[r.id].arrived_at
    least = [r for r in first.values() if r.geohash in cells]
    repeats_after_ten = sum(r.arrived_at - first[r.id].arrived_at > dt.timedelta(minutes=10) for r in drawn.collect())
    assert len(least) <= rows["first"].rows <= len(least) + repeats_after_ten < rows["all"].rows


def test_busiest_zones_match_batch_counts(spark, feed):
    pairs = spatial_join(_kept(spark, feed, 0.8), common.index(spark, feed))
    counts = {}
    for r in pairs.groupBy(F.window("arrived_at", "15 minutes").start.alias("w"), "neighborhood").agg(
            F.count("*").alias("n"), F.avg("Trip_distance").alias("m")).collect():
        counts.setdefault(r.w, []).append((-r.n, r.neighborhood.encode(), r.m))
    want = [(w, i + 1, name.decode(), -n, pytest.approx(-n / 0.8), m if m is None else pytest.approx(m))
            for w, zones in counts.items() for i, (n, name, m) in enumerate(sorted(zones, key=lambda z: z[:2])[:10])]
    assert len(counts) == 2
    assert sorted(map(tuple, reports.stream_busiest_zones(spark, feed, 0.8).collect())) == sorted(want, key=lambda r: r[:2])


def test_late_arrivals_move_the_running_mean(spark, feed):
    kept = {(r.id, r.arrived_at) for r in _kept(spark, feed, 0.2).collect()}
    files = {}
    for r in read_table(spark, feed, "trip_feed").collect():
        files.setdefault(r.feed_file, []).append(r)
    top, so_far, want = None, [], {}
    mean = lambda v: sum(v) / len(v) if v else None
    for k in sorted(files):
        late = [r for r in files[k] if top is not None and r.id < top]
        values = lambda rows: [r.Trip_distance for r in rows if (r.id, r.arrived_at) in kept and r.Trip_distance is not None]
        without = so_far + values([r for r in files[k] if r not in late])
        so_far = so_far + values(files[k])
        want[k] = (len(files[k]), len(late), sum((r.id, r.arrived_at) in kept for r in late), mean(without), mean(so_far))
        top = max([r.id for r in files[k]] + ([top] if top is not None else []))
    got = {r.feed_file: tuple(r)[1:] for r in reports.stream_late_arrivals(spark, feed).collect()}
    at_trigger = {r.feed_file: r.mean_at_trigger for r in jobs.running_mean_by_trigger(spark, feed).collect()}
    assert got.keys() == want.keys() and sum(w[1] for w in want.values()) > 10
    for k, w in want.items():
        assert got[k][:3] == w[:3] and got[k][3:] == pytest.approx(w[3:]) and got[k][4] == pytest.approx(at_trigger[k])


def test_merged_cell_statistics_match_one_aggregation(spark, feed):
    v = F.col("Trip_distance")
    want = {r.geohash: r for r in _kept(spark, feed, 0.9).groupBy("geohash").agg(
        F.count("*").alias("rows"), F.count(v).alias("n_h"), F.sum(v).alias("sum"), F.avg(v).alias("mean"), F.var_samp(v).alias("var")).collect()}
    got = {r.geohash: r for r in jobs.strata_table_upsert(spark, feed, 0.9).collect()}
    assert got.keys() == want.keys() and any(r.n_h > 2 for r in want.values())
    for cell, w in want.items():
        for c in ("rows", "n_h", "sum", "mean", "var"):
            assert got[cell][c] == (w[c] if w[c] is None else pytest.approx(w[c])), c
