"""Sampling rates that differ by cell: setting them from a pilot, and estimating with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.operators.broadcast import broadcast_if_small
from geostrata.operators.cell_join import join_on_cell
from geostrata.operators.sampling import check_fraction
from geostrata.plans import common
from geostrata.plans.estimation import sample_rows
from geostrata.sources.rates import current_rates
from geostrata.sources.tables import read_table


def rated_estimates(points: DataFrame, rates: DataFrame, seed: int = 7) -> DataFrame:
    """Estimated total and mean distance from a sample at each cell's own rate, beside the exact figures of these cells.

    A cell's sampled values stand for ``n / rate`` ones. Cells add their variances
    ``(1 - rate) * N^2 * s^2 / n``; one with fewer than two values adds nothing.
    """
    v, rate = F.col("Trip_distance"), F.col("rate")
    drawn = F.when(hash_coin(F.col("id"), seed) < rate, v)
    cells = join_on_cell(points, rates.select("geohash", "rate")).groupBy("geohash", "rate").agg(
        F.count(drawn).alias("n"), F.coalesce(F.sum(drawn), F.lit(0.0)).alias("sum"), F.var_samp(drawn).alias("var"),
        F.sum(v).alias("all"), F.count(v).alias("n_all"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), total(F.col("n") / rate).alias("n_pop"), total(F.col("sum") / rate).alias("est_total"),
        total((1 - rate) * F.col("n") * F.col("var") / (rate * rate)).alias("var_total"),
        F.sum("all").alias("true_total"), F.sum("n_all").alias("n_all"))
    some = F.col("n") > 0
    return sums.select("n", "n_pop", "est_total", F.when(some, F.col("est_total") / F.col("n_pop")).alias("est_mean"), "var_total",
                       F.when(some, F.sqrt("var_total") / F.col("n_pop")).alias("se_mean"), "true_total",
                       F.when(F.col("n_all") > 0, F.col("true_total") / F.col("n_all")).alias("true_mean"))


def rated_estimate(spark: SparkSession, data_dir: str, seed: int = 7, bits: int = 30) -> DataFrame:
    """Estimates from trips sampled at the current rates of their cells, beside the exact figures."""
    return rated_estimates(common.points(spark, data_dir, bits), current_rates(read_table(spark, data_dir, "cell_rates")), seed)


def optimal_rates(cells: DataFrame, fraction: float) -> DataFrame:
    """``cells`` (``n_h``, ``s_h``) with the ``rate`` that spends the same sample size where values vary most.

    Cells with a deviation ``s_h`` get the rate ``min(1, t * s_h)``, all others ``fraction``.
    The factor ``t`` keeps the sum of sample sizes. It depends on which cells reach rate 1:
    those with the largest deviations. So sums over all larger deviations are taken for each
    one, in blocks of similar deviations, and the largest that stays below rate 1 gives ``t``.
    """
    f = check_fraction(fraction)
    if f == 1.0:
        return cells.withColumn("rate", F.lit(1.0))
    size = F.col("n_h") / F.lit(f)
    sizes = (cells.where("s_h is not null").groupBy("s_h").agg(F.sum(size).alias("size"))
             .withColumn("weight", F.col("size") * F.col("s_h")).withColumn("block", F.floor(F.log2("s_h") * 64)))
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    larger = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # some thousand rows at most
    everything = Window.partitionBy()
    offsets = blocks.select("block", *(F.coalesce(F.sum(c).over(larger), F.lit(0.0)).alias(f"{c}_before") for c in ("size", "weight")),
                            (F.sum("size").over(everything) * F.lit(f)).alias("wanted"), F.sum("weight").over(everything).alias("whole"))
    within = Window.partitionBy("block").orderBy(F.desc("s_h")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(within), F.lit(0.0)) + F.col(f"{c}_before")
    factors = sizes.join(F.broadcast(offsets), "block").select(
        "s_h", ((F.col("wanted") - before("size")) / F.greatest(F.col("whole") - before("weight"), F.col("weight"))).alias("t"))
    factor = factors.where(F.col("t") * F.col("s_h") <= 1 + 1e-12).agg(F.max_by("t", "s_h").alias("t"))
    return cells.join(F.broadcast(factor)).withColumn(
        "rate", F.when(F.col("s_h").isNotNull(), F.least(F.lit(1.0), F.col("t") * F.col("s_h"))).otherwise(F.lit(f))).drop("t")


def neyman_rates(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7, bits: int = 30,
                 log_path: str | None = None) -> DataFrame:
    """Sampling rates for all covered cells from a pilot sample, also written as a rate log for the sampler."""
    v = F.col("Trip_distance")
    pilot = sample_rows(spark, data_dir, fraction, seed, bits).groupBy("geohash").agg(
        F.count(v).alias("n_h"), F.when(F.min(v) < F.max(v), F.stddev_samp(v)).alias("s_h"))
    covered = common.cover(spark, data_dir, bits).select("geohash").distinct()
    cells = common.write_table(covered.join(broadcast_if_small(pilot), "geohash", "left").fillna(0, ["n_h"]), common.job_dir(spark, "pilot_cells"))
    rated = common.write_table(optimal_rates(cells, fraction), common.job_dir(spark, "optimal_rates"))
    common.write_table(rated.select("geohash", "rate", F.current_timestamp().alias("set_at")), log_path or common.job_dir(spark, "rate_log"))
    return rated.select("geohash", "n_h", "s_h", "rate")
