"""Batch sampling and estimation jobs.

The sample is the spatial stratified Bernoulli sample: valid trips in a covered
cell whose keyed coin (seed 7 by default) is below the rate f. Per-cell
statistics and the stratified estimators follow the formulas in
:mod:`geostrata.operators.stats`. Each function takes a session and a folder of
input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.operators import sampling as smp
from geostrata.operators import stats as st
from geostrata.operators.broadcast import broadcast_if_small
from geostrata.operators.join import covered_points, spatial_join as _spatial_join
from geostrata.operators.prefix import running_sums
from geostrata.plans import common
from geostrata.sources.rates import current_rates, rejected_rates
from geostrata.sources.tables import read_table
from geostrata.sources.trips import id_slice


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                bits: int = 30) -> DataFrame:
    """Sampled trip rows ``id, lon, lat, Trip_distance, geohash, coin``."""
    return smp.spatial_sample(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits),
                              fraction, seed)


def spatial_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                   bits: int = 30) -> DataFrame:
    """Reproducible spatial stratified Bernoulli sample at one rate for every covered cell."""
    return sample_rows(spark, data_dir, fraction, seed, bits).select("id", "geohash", "Trip_distance", "coin")


def spatial_sample_rand(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30) -> DataFrame:
    """The sample drawn with ``rand(seed)`` per row instead of the keyed coin."""
    s = smp.spatial_sample_rand(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits),
                                fraction, seed)
    return s.select("id", "geohash", "Trip_distance", "coin")


def cell_rates_current(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Current valid rate per cell; rejected cells are written with their raw log rows."""
    rates = read_table(spark, data_dir, "cell_rates")
    common.write_table(rejected_rates(rates), rejected_dir or common.job_dir(spark, "rejected_rates"))
    return current_rates(rates)


def spatial_sample_rates(spark: SparkSession, data_dir: str, seed: int = 7, default_rate: float = 0.0,
                         bits: int = 30, rates_path: str | None = None) -> DataFrame:
    """Trips sampled with their cell's current rate (cells without a rate use the default).

    The rate log is table ``cell_rates``, or the one at ``rates_path``.
    """
    rates = current_rates(spark.read.parquet(rates_path) if rates_path else read_table(spark, data_dir, "cell_rates"))
    s = smp.sample_by_rates(common.points(spark, data_dir, bits), rates, seed, default_rate)
    return s.select("id", "geohash", "Trip_distance", "rate")


def strata_stats(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                 bits: int = 30) -> DataFrame:
    """Per-cell statistics of sampled trip distance with the stratified terms."""
    return st.strata_stats(sample_rows(spark, data_dir, fraction, seed, bits), fraction)


def strata_extra(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                 bits: int = 30) -> DataFrame:
    """Per-cell maximum and skewness of sampled trip distance."""
    return st.strata_extra(sample_rows(spark, data_dir, fraction, seed, bits))


def stratified_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30) -> DataFrame:
    """Estimated total and mean distance of covered trips with variance and SE."""
    return st.estimators(strata_stats(spark, data_dir, fraction, seed, bits), fraction)


def covered_truth(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Exact figures over every covered valid trip row (the estimates' target)."""
    rows = covered_points(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits))
    return st.population_summary(rows)


def approx_covered_mean(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30) -> DataFrame:
    """Mean distance of covered trips estimated from the stratified sample, with SE."""
    return stratified_estimate(spark, data_dir, fraction, seed, bits).select("est_mean", "se_mean", "n")


def sampling_accuracy_benchmark(spark: SparkSession, data_dir: str, fractions=(0.1, 0.2, 0.4, 0.8),
                                seed: int = 7, bits: int = 30) -> DataFrame:
    """Sampled estimates at several rates against the exact covered mean.

    One scan serves every rate: each covered row is tagged with the rates whose
    sample holds it (coin < f; the samples are nested), plus rate 1 for the
    exact figures, and one aggregation by (rate, cell) follows.
    """
    fr = [smp.check_fraction(f) for f in fractions]
    rows = covered_points(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits))
    rows = rows.withColumn("coin", hash_coin(F.col("id"), seed))
    tagged = rows.select(
        "geohash", "Trip_distance",
        F.explode(F.filter(F.array(*[F.lit(f) for f in sorted(set(fr) | {1.0})]),
                           lambda f: F.col("coin") < f)).alias("fraction"),
    )
    v = F.col("Trip_distance")
    cells = tagged.groupBy("fraction", "geohash").agg(
        F.avg(v).alias("mean"), F.var_samp(v).alias("var"), F.count(v).cast("double").alias("count")
    )
    f = F.col("fraction")
    cells = cells.select(
        "fraction", "count",
        F.coalesce(F.col("mean") * F.col("count"), F.lit(0.0)).alias("NhYbarh"),
        F.coalesce((1 - f) / (f * f) * F.col("count") * F.col("var"), F.lit(0.0)).alias("quantity"),
    )
    per = cells.groupBy("fraction").agg(
        F.sum("count").cast("long").alias("n"),
        F.sum("NhYbarh").alias("tau_sample"),
        F.sum("quantity").alias("var_total"),
    )
    rates = spark.createDataFrame([(x,) for x in sorted(set(fr) | {1.0})], "fraction double")
    per = rates.join(per, "fraction", "left").withColumn("n", F.coalesce("n", F.lit(0)))  # a rate without sampled rows too
    n_pop = F.col("n") / f
    per = per.select(
        "fraction", "n",
        F.when(F.col("n") > 0, F.col("tau_sample") / F.col("n")).alias("est_mean"),
        F.when(F.col("n") > 0, F.sqrt(F.col("var_total") / (n_pop * n_pop))).alias("se_mean"),
    )
    # ``per`` holds one row per rate, so a whole-table window over it is tiny.
    everything = Window.partitionBy()
    true_mean = F.max(F.when(F.col("fraction") == 1.0, F.col("est_mean"))).over(everything)
    with_truth = per.withColumn("true_mean", true_mean).where(F.col("fraction").isin(*fr))
    return with_truth.select(
        F.col("fraction").cast("double").alias("fraction"), "n", "est_mean", "se_mean", "true_mean",
        (F.abs(F.col("est_mean") - F.col("true_mean")) / F.abs(F.col("true_mean"))).alias("rel_error"),
    )


def zone_strata_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                         bits: int = 30) -> DataFrame:
    """Per neighborhood: trips and mean distance estimated from the sample."""
    sample = sample_rows(spark, data_dir, fraction, seed, bits)
    pairs = _spatial_join(sample, common.index(spark, data_dir, bits))
    return zone_sample_estimates(pairs, fraction)


def zone_sample_estimates(pairs: DataFrame, fraction: float) -> DataFrame:
    """Per-name estimates from sampled (row, feature) pairs."""
    f = smp.check_fraction(fraction)
    v = F.col("Trip_distance")
    agg = pairs.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("sampled"), F.count(v).alias("n"), F.avg(v).alias("est_mean"),
        F.var_samp(v).alias("s2"),
    )
    return agg.select(
        "neighborhood", "sampled", (F.col("sampled") / F.lit(f)).alias("est_trips"), "n", "est_mean",
        F.sqrt(F.lit(1.0 - f) * F.col("s2") / F.col("n")).alias("se_mean"),
    )


def estimate_vs_truth_by_zone(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                              bits: int = 30) -> DataFrame:
    """Per neighborhood, sampled estimates beside the exact figures, and whether a mean misses by over two standard errors.

    The sample is part of the joined rows, so one join and one aggregation give both.
    """
    f = smp.check_fraction(fraction)
    v, drawn = F.col("Trip_distance"), hash_coin(F.col("id"), seed) < F.lit(f)
    picked = F.when(drawn, v)
    found = _spatial_join(common.points(spark, data_dir, bits), common.index(spark, data_dir, bits)).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("trips"), (F.count(F.when(drawn, 1)) / F.lit(f)).alias("est_trips"), F.avg(v).alias("true_mean"),
        F.avg(picked).alias("est_mean"), F.sqrt(F.lit(1.0 - f) * F.var_samp(picked) / F.nullif(F.count(picked), F.lit(0))).alias("se_mean"))
    miss = F.abs(F.col("est_mean") - F.col("true_mean"))
    miss = F.when(miss < 1e-9, 0.0).otherwise(miss)  # rounding alone is no error
    return found.select(
        "neighborhood", "trips", "est_trips", (F.abs(F.col("est_trips") - F.col("trips")) / F.col("trips")).alias("trips_rel_error"),
        "true_mean", "est_mean", "se_mean", F.when(F.col("true_mean") != 0, miss / F.abs("true_mean")).alias("mean_rel_error"),
        F.when(miss == 0, F.when(F.col("se_mean").isNotNull(), False)).otherwise(miss > 2 * F.col("se_mean")).alias("outside_2se"))


def approx_zone_counts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7,
                       bits: int = 30) -> DataFrame:
    """Trips per neighborhood estimated from a uniform Bernoulli sample.

    The coin is applied before the join, so only about f of the trip rows reach
    the spatial join.
    """
    f = smp.check_fraction(fraction)
    pts = common.points(spark, data_dir, bits).where(hash_coin(F.col("id"), seed) < F.lit(f))
    pairs = _spatial_join(pts, common.index(spark, data_dir, bits))
    return pairs.groupBy("neighborhood").agg((F.count(F.lit(1)) / F.lit(f)).alias("est_trips")).where(
        F.col("est_trips") > 0
    )


def sample_allocation(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                      bits: int = 30) -> DataFrame:
    """Per covered cell: covered rows, sampled rows and the realised rate."""
    f = smp.check_fraction(fraction)
    rows = covered_points(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits))
    agg = rows.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("covered"),
        F.count(F.when(hash_coin(F.col("id"), seed) < F.lit(f), 1)).alias("sampled"),
    )
    return agg.select("geohash", "covered", "sampled", (F.col("sampled") / F.col("covered")).alias("realized_rate"))


def running_mean_by_slice(spark: SparkSession, data_dir: str, rows_per_slice: int = 3000,
                          fraction: float = 0.2, seed: int = 7, bits: int = 30) -> DataFrame:
    """Sampled mean after each id slice, as state-at-slice and as the running
    accumulation of per-slice states."""
    slice_of = id_slice(rows_per_slice)
    slices = (
        common.trips(spark, data_dir).where(F.col("id").isNotNull())
        .groupBy(slice_of.alias("batch_no")).agg(F.count(F.lit(1)).alias("rows"))
    )
    v = F.col("Trip_distance")
    sampled = (
        sample_rows(spark, data_dir, fraction, seed, bits)
        .groupBy(slice_of.alias("batch_no"))
        .agg(F.count(v).alias("n"), F.coalesce(F.sum(v), F.lit(0.0)).alias("tau"))
    )
    per = slices.join(sampled, "batch_no", "left").select(
        "batch_no", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("tau", F.lit(0.0)).alias("tau")
    )
    per = common.write_table(per, common.job_dir(spark, "slice_sums"))  # read several times by the running sums
    return running_means(per, "batch_no", "mean_at_slice", "mean_over_slices")


def running_means(per: DataFrame, order: str, at_name: str, over_name: str) -> DataFrame:
    """From per-step ``n, tau`` rows: cumulative state and the accumulation over steps."""
    cum = running_sums(per, order, ["n", "tau"]).select(
        order, F.col("n_cum").alias("n_k"), F.col("tau_cum").alias("tau_k")
    )
    cum2 = running_sums(cum, order, ["n_k", "tau_k"])
    return cum2.select(
        order,
        F.col("n_k").cast("long").alias("n_k"),
        F.col("tau_k").cast("double").alias("tau_k"),
        F.when(F.col("n_k") > 0, F.col("tau_k") / F.col("n_k")).alias(at_name),
        F.when(F.col("n_k_cum") > 0, F.col("tau_k_cum") / F.col("n_k_cum")).alias(over_name),
    )
