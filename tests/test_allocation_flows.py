"""Rates by cell, flows between zones and the check of covers, against plain versions."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from geostrata.operators.recall import recall
from geostrata.plans import allocation, common, estimation, flows, spatial
from geostrata.sources.rates import current_rates
from geostrata.sources.tables import read_table


def test_optimal_rates_spend_the_pilot_size(spark):
    draw = random.Random(1)
    cells = [(i, draw.randrange(1, 40), draw.choice([None, 1.0, draw.lognormvariate(0, 2)])) for i in range(200)] + [(-1, 0, None)]
    table = spark.createDataFrame(cells, "cell int, n_h long, s_h double")
    for f in (0.05, 0.3, 0.9, 1.0):
        rate = {r.cell: r.rate for r in allocation.optimal_rates(table, f).collect()}
        varied = [(c, n / f, s) for c, n, s in cells if s is not None]
        assert len(rate) == len(cells) and all(0 < r <= 1 for r in rate.values())
        assert all(rate[c] == f for c, _, s in cells if s is None)
        assert sum(rate[c] * size for c, size, _ in varied) == pytest.approx(f * sum(size for _, size, _ in varied))
        factors = [rate[c] / s for c, _, s in varied if rate[c] < 1]
        assert not factors or max(factors) == pytest.approx(min(factors))
        assert all(s * min(factors, default=1) >= 1 - 1e-9 for c, _, s in varied if rate[c] == 1 and factors)


def test_rate_log_feeds_the_sampler(spark, tiny, tmp_path):
    log = str(tmp_path / "log")
    rates = {r.geohash: r.rate for r in allocation.neyman_rates(spark, tiny, log_path=log).collect()}
    assert rates.keys() == {r.geohash for r in spatial.cover_distinct(spark, tiny).select("geohash").collect()}
    sample = estimation.spatial_sample_rates(spark, tiny, rates_path=log)
    assert sample.count() > 0 and all(rates[r.geohash] == r.rate for r in sample.collect())


def test_rated_estimates_match_their_formulas(spark, tiny):
    points, rates = common.points(spark, tiny), current_rates(read_table(spark, tiny, "cell_rates"))
    got = allocation.rated_estimate(spark, tiny).first()
    cells = {}
    for r in estimation.spatial_sample_rates(spark, tiny).where("Trip_distance is not null").collect():
        cells.setdefault((r.geohash, r.rate), []).append(r.Trip_distance)
    size = sum(len(v) / rate for (_, rate), v in cells.items())
    var = sum((1 - rate) * (len(v) / rate) ** 2 * statistics.variance(v) / len(v) for (_, rate), v in cells.items() if len(v) > 1)
    assert (got.n, got.n_pop) == (sum(map(len, cells.values())), pytest.approx(size))
    assert got.est_total == pytest.approx(sum(sum(v) / rate for (_, rate), v in cells.items()))
    assert (got.var_total, got.se_mean) == (pytest.approx(var), pytest.approx(math.sqrt(var) / size))
    whole = allocation.rated_estimates(points, rates.withColumn("rate", F.lit(1.0))).first()
    assert whole.est_total == pytest.approx(got.true_total) and whole.var_total == 0 and whole.est_mean == pytest.approx(got.true_mean)
    none = allocation.rated_estimates(points.limit(0), rates).first()
    assert (none.n, none.est_total, none.est_mean, none.true_total) == (0, 0.0, None, None)


def test_flows_match_two_joins_and_turn_around(spark, tiny, tmp_path):
    trips = common.trips(spark, tiny).where("id is not null").withColumn("id", F.monotonically_increasing_id())
    back = {"Pickup_longitude": "Dropoff_doubleitude", "Pickup_latitude": "Dropoff_latitude"}
    back |= {v: k for k, v in back.items()}
    turned = trips.select(*(F.col(back.get(c, c)).alias(c) for c in trips.columns))
    found = []
    for name, table in (("there", trips), ("back", turned)):
        table.write.parquet(str(tmp_path / name / "taxi_trips.parquet"))
        read_table(spark, tiny, "neighborhoods").write.parquet(str(tmp_path / name / "neighborhoods.parquet"))
        found.append({(r[0], r[1]): r.trips for r in flows.zone_flows(spark, str(tmp_path / name)).collect()})
    assert len(found[0]) > 100 and {(b, a): n for (a, b), n in found[0].items()} == found[1]
    ends = [spatial.spatial_join(spark, str(tmp_path / name)).select("id", F.col("neighborhood").alias(name)).distinct() for name in ("there", "back")]
    want = {(r.there, r.back): r["count"] for r in ends[0].join(ends[1], "id").groupBy("there", "back").count().collect()}
    assert found[0] == want


def test_recall_reports_a_cell_taken_out(spark, tiny):
    right = spatial.cover_recall(spark, tiny).first()
    joined = spatial.spatial_join(spark, tiny)
    assert (right.missed_rows, right.missed_share) == (0, 0.0) and right.inside_rows > 100
    points = common.points(spark, tiny)
    pairs = common.index(spark, tiny).select("geohash", "feature_id").join(points, "geohash").groupBy("geohash", "feature_id").count()
    inside = joined.join(points.select("id", "geohash").distinct(), "id").groupBy("geohash", "feature_id").count()
    cell = inside.join(pairs.drop("count"), ["geohash", "feature_id"]).orderBy(F.desc("count")).first()
    cover = common.cover(spark, tiny).where((F.col("geohash") != cell.geohash) | (F.col("feature_id") != cell.feature_id))
    assert recall(points, common.shapes(spark, tiny), cover).first().missed_rows > 0


def test_estimates_beside_the_truth(spark, tiny):
    rows = estimation.estimate_vs_truth_by_zone(spark, tiny).collect()
    exact = {r.neighborhood: r.trips for r in spatial.zone_counts(spark, tiny).collect()}
    sampled = {r.neighborhood: r for r in estimation.zone_strata_estimate(spark, tiny).collect()}
    assert {r.neighborhood: r.trips for r in rows} == exact
    for r in rows:
        s = sampled.get(r.neighborhood)
        assert r.est_trips == (s.est_trips if s else 0)
        assert (r.est_mean, r.se_mean) == ((pytest.approx(s.est_mean), pytest.approx(s.se_mean)) if s else (None, None))
        assert (r.outside_2se is None) == (r.se_mean is None)
    for r in estimation.estimate_vs_truth_by_zone(spark, tiny, 1.0).collect():
        assert r.trips_rel_error == 0 and r.mean_rel_error in (0, None) and r.outside_2se in (False, None)
