"""Per-stratum statistics and stratified estimators.

For stratum h with n_h sampled values (non-null), sample mean ybar_h and sample
variance s2_h, drawn at fraction f so that N_h is estimated as n_h / f:

* ``NhYbarh = ybar_h * n_h`` (the stratum's sample total);
* ``quantity = (1 - n_h/N_h) * N_h^2 * s2_h / n_h = (1 - f) * n_h * s2_h / f^2``,
  the stratum's term of the variance of the estimated total (0 when s2_h is
  undefined, i.e. fewer than two values).

The population estimates sum these over strata: ``tau_sample`` = sum of NhYbarh
(the sample total), ``est_total`` = tau_sample / f, ``est_mean`` = tau_sample / n,
``n_pop`` = n / f, ``var_total`` = sum of quantity, ``var_mean`` =
var_total / n_pop^2 and ``se_mean`` = sqrt(var_mean).

All per-stratum aggregates are algebraic (count, sum, mean, variance merge
partially), so Spark combines them map-side and a hot cell never concentrates
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strata_terms(f: float, mean: Column, var: Column, count: Column) -> dict[str, Column]:
    """NhYbarh and quantity of a stratum from its mean, variance and count."""
    f = float(f)
    return {
        "NhYbarh": F.coalesce(mean * count, F.lit(0.0)),
        "quantity": F.coalesce(F.lit((1.0 - f) / (f * f)) * count * var, F.lit(0.0)),
    }


def strata_stats(sample: DataFrame, fraction: float, value: str = "Trip_distance",
                 by: str = "geohash") -> DataFrame:
    """One row per stratum: mean, var, sum, count (n_h as double), NhYbarh, quantity."""
    v = F.col(value)
    agg = sample.groupBy(by).agg(
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var"),
        F.sum(v).alias("sum"),
        F.count(v).cast("double").alias("count"),
    )
    terms = strata_terms(fraction, F.col("mean"), F.col("var"), F.col("count"))
    return agg.select(by, "mean", "var", "sum", "count", terms["NhYbarh"].alias("NhYbarh"),
                      terms["quantity"].alias("quantity"))


def estimators(strata: DataFrame, fraction: float, *group: str) -> DataFrame:
    """Population estimates from per-stratum rows (one row per ``group``)."""
    f = float(fraction)
    agg = strata.groupBy(*group).agg(
        F.coalesce(F.sum("count"), F.lit(0.0)).cast("long").alias("n"),
        F.coalesce(F.sum("NhYbarh"), F.lit(0.0)).alias("tau_sample"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("var_total"),
    )
    return estimates_from_sums(agg, f, *group)


def estimates_from_sums(agg: DataFrame, fraction: float, *group: str) -> DataFrame:
    """Estimator columns from ``n``, ``tau_sample`` and ``var_total``."""
    f = float(fraction)
    n = F.col("n")
    n_pop = n / F.lit(f)
    has_n = n > 0
    var_mean = F.when(has_n, F.col("var_total") / (n_pop * n_pop))
    return agg.select(
        *group,
        "n",
        "tau_sample",
        (F.col("tau_sample") / F.lit(f)).alias("est_total"),
        F.when(has_n, F.col("tau_sample") / n).alias("est_mean"),
        n_pop.cast("double").alias("n_pop"),
        "var_total",
        var_mean.alias("var_mean"),
        F.sqrt(var_mean).alias("se_mean"),
    )


def strata_extra(sample: DataFrame, value: str = "Trip_distance", by: str = "geohash") -> DataFrame:
    """Per stratum: n, max and population skewness m3 / m2^1.5 (null if n < 2 or m2 = 0)."""
    v = F.col(value)
    return sample.groupBy(by).agg(
        F.count(v).alias("n"),
        F.max(v).alias("max"),
        F.skewness(v).alias("skewness"),
    )


def population_summary(rows: DataFrame, value: str = "Trip_distance", cell: str = "geohash") -> DataFrame:
    """Exact figures over all rows: rows, n, total, mean, var, cells."""
    v = F.col(value)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var"),
        F.countDistinct(cell).alias("cells"),
    )
