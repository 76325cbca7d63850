import hashlib
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.operators import stats as st
from geostrata.operators.sampling import sample_by_rates, spatial_sample
from geostrata.plans import common, estimation


def py_coin(seed, key):
    return int(hashlib.md5(f"{seed}|{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_coin_matches_md5(spark):
    ids = [0, 1, 42, 17179869185, -5]
    got = spark.createDataFrame([(i,) for i in ids], "id long").select(hash_coin("id", 7).alias("c")).collect()
    assert [r.c for r in got] == [py_coin(7, i) for i in ids]


def test_sample_laws(spark, tiny):
    pts = common.points(spark, tiny)
    cover = common.cover(spark, tiny)
    full = spatial_sample(pts, cover, 1.0).count()
    covered = estimation.covered_truth(spark, tiny).first().rows
    assert full == covered
    small = spatial_sample(pts, cover, 0.2).select("id", "coin")
    big = spatial_sample(pts, cover, 0.5).select("id", "coin")
    assert small.exceptAll(big).count() == 0
    # independent of partitioning
    again = spatial_sample(pts.repartition(7), cover, 0.2).select("id", "coin")
    assert small.exceptAll(again).count() == 0 and again.exceptAll(small).count() == 0
    with pytest.raises(ValueError):
        spatial_sample(pts, cover, 0.0)


def test_equal_rates_match_spatial_sample(spark, tiny):
    pts = common.points(spark, tiny)
    cells = common.cover(spark, tiny).select("geohash").distinct()
    rates = cells.withColumn("rate", F.lit(0.3))
    a = sample_by_rates(pts, rates, 7).select("id", "geohash")
    b = spatial_sample(pts, cells, 0.3).select("id", "geohash")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_strata_stats_against_pandas(spark):
    # Made-up sampled rows: a 1-row stratum, an all-null stratum, a constant one.
    rows = [("a", 1.0), ("b", None), ("b", None), ("c", 2.0), ("c", 2.0), ("d", 1.5), ("d", 4.0), ("d", None), ("d", 7.25)]
    df = spark.createDataFrame(rows, "geohash string, Trip_distance double")
    f = 0.25
    got = {r.geohash: r for r in st.strata_stats(df, f).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        v = part["v"].dropna()
        r = got[g]
        assert r["count"] == len(v)
        if len(v) == 0:
            assert r.mean is None and r.sum is None and r.NhYbarh == 0.0 and r.quantity == 0.0
            continue
        assert r.mean == pytest.approx(v.mean()) and r.sum == pytest.approx(v.sum())
        s2 = v.var(ddof=1) if len(v) > 1 else None
        assert (r.var is None) == (s2 is None)
        q = 0.0 if s2 is None else (1 - f) * len(v) * s2 / f**2
        assert r.quantity == pytest.approx(q) and r.NhYbarh == pytest.approx(v.mean() * len(v))


def test_full_fraction_recovers_truth(spark, tiny):
    est = estimation.stratified_estimate(spark, tiny, fraction=1.0).first()
    truth = estimation.covered_truth(spark, tiny).first()
    assert est.var_total == 0.0 and est.n == truth.n
    assert est.est_total == pytest.approx(truth.total) and est.est_mean == pytest.approx(truth.mean)


def test_accuracy_benchmark_matches_single_runs(spark, tiny):
    bench = {r.fraction: r for r in estimation.sampling_accuracy_benchmark(spark, tiny).collect()}
    truth = estimation.covered_truth(spark, tiny).first().mean
    for f in (0.1, 0.2, 0.4, 0.8):
        one = estimation.stratified_estimate(spark, tiny, fraction=f).first()
        assert bench[f].n == one.n
        assert bench[f].est_mean == pytest.approx(one.est_mean)
        assert bench[f].se_mean == pytest.approx(one.se_mean)
        assert bench[f].true_mean == pytest.approx(truth)


def test_running_mean_by_slice_last_equals_estimate(spark, tiny):
    rows = estimation.running_mean_by_slice(spark, tiny, rows_per_slice=300).orderBy("batch_no").collect()
    est = estimation.stratified_estimate(spark, tiny).first()
    assert rows[-1].n_k == est.n and rows[-1].mean_at_slice == pytest.approx(est.est_mean)
    acc_tau = acc_n = 0.0
    for r in rows:
        acc_tau += r.tau_k
        acc_n += r.n_k
        assert r.mean_over_slices == pytest.approx(acc_tau / acc_n)


def test_strata_extra_skewness(spark):
    rows = [("a", 1.0), ("b", 2.0), ("b", 2.0), ("c", 1.0), ("c", 2.0), ("c", 4.0), ("d", None)]
    got = {r.geohash: r for r in st.strata_extra(spark.createDataFrame(rows, "geohash string, Trip_distance double")).collect()}
    assert got["a"].skewness is None and got["b"].skewness is None and got["d"].max is None
    v = [1.0, 2.0, 4.0]
    m = sum(v) / 3
    m2 = sum((x - m) ** 2 for x in v) / 3
    m3 = sum((x - m) ** 3 for x in v) / 3
    assert got["c"].skewness == pytest.approx(m3 / m2**1.5)


def test_zone_estimates_and_allocation(spark, tiny):
    alloc = estimation.sample_allocation(spark, tiny)
    assert alloc.agg(F.sum("sampled")).first()[0] == estimation.spatial_sample(spark, tiny).count()
    z = estimation.zone_strata_estimate(spark, tiny, fraction=1.0)
    counts = {r.neighborhood: r.trips for r in common_zone_counts(spark, tiny)}
    assert {r.neighborhood: r.est_trips for r in z.collect()} == pytest.approx(counts)


def common_zone_counts(spark, tiny):
    from geostrata.plans import spatial
    return spatial.zone_counts(spark, tiny).collect()
