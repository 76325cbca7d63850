"""Per-cell statistics that can be added up: of one batch, and of two tables together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``m2`` is the sum of squared deviations from the mean.
PARTIALS = "geohash string, rows bigint, n_h bigint, sum double, sum_sq double, mean double, m2 double"


def cell_partials(rows: DataFrame, value: str = "Trip_distance") -> DataFrame:
    v = F.col(value)
    return rows.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n_h"), F.sum(v).alias("sum"),
        F.sum(v * v).alias("sum_sq"), F.avg(v).alias("mean"),
        F.coalesce(F.var_samp(v) * (F.count(v) - 1), F.lit(0.0)).alias("m2"),
    )


def merged(one: DataFrame, other: DataFrame) -> DataFrame:
    """The statistics of both tables' rows; counts and sums add, means and deviations combine exactly."""
    a, b = one.alias("a"), other.alias("b")
    na = F.coalesce(F.col("a.n_h"), F.lit(0))
    nb = F.coalesce(F.col("b.n_h"), F.lit(0))
    n = na + nb
    delta = F.col("b.mean") - F.col("a.mean")
    mean = (F.when(na == 0, F.col("b.mean")).when(nb == 0, F.col("a.mean"))
            .otherwise(F.col("a.mean") + delta * nb / n))
    m2 = (F.when(na == 0, F.col("b.m2")).when(nb == 0, F.col("a.m2"))
          .otherwise(F.col("a.m2") + F.col("b.m2") + delta * delta * na * nb / n))

    def add(c):
        return F.when(F.col(f"a.{c}").isNull(), F.col(f"b.{c}")).when(F.col(f"b.{c}").isNull(), F.col(f"a.{c}")) \
            .otherwise(F.col(f"a.{c}") + F.col(f"b.{c}"))

    return a.join(b, F.col("a.geohash") == F.col("b.geohash"), "full_outer").select(
        F.coalesce(F.col("a.geohash"), F.col("b.geohash")).alias("geohash"),
        (F.coalesce(F.col("a.rows"), F.lit(0)) + F.coalesce(F.col("b.rows"), F.lit(0))).alias("rows"),
        n.alias("n_h"), add("sum").alias("sum"), add("sum_sq").alias("sum_sq"),
        mean.alias("mean"), m2.alias("m2"),
    )
