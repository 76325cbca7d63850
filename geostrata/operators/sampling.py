"""Spatial stratified Bernoulli sampling.

Strata are geohash cells. A trip row is kept when its cell is covered by at least
one zone and its keyed coin is below the cell's rate. Rows outside the cover are
never kept, so estimates describe the covered area. The cell lookup is a
broadcast left-semi (or left) join against the small cell table, and the coin is
an md5 of the row key, so sampling is a single narrow stage with no shuffle and a
hot cell costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.operators.cell_join import join_on_cell


def check_fraction(fraction: float) -> float:
    if not (0.0 < float(fraction) <= 1.0):
        raise ValueError(f"sampling fraction must be in (0, 1], got {fraction!r}")
    return float(fraction)


def spatial_sample(points: DataFrame, cells: DataFrame, fraction: float = 0.2, seed: int = 7,
                   key: str = "id") -> DataFrame:
    """Rows of ``points`` (with ``geohash``) in a covered cell whose coin < fraction.

    ``cells`` lists covered cells (column ``geohash``; duplicates are allowed).
    Adds column ``coin``. Works on batch and streaming ``points``.
    """
    check_fraction(fraction)
    covered = join_on_cell(points, cells.select("geohash").distinct(), "left_semi")
    return covered.withColumn("coin", hash_coin(F.col(key), seed)).where(F.col("coin") < F.lit(fraction))


def sample_by_rates(points: DataFrame, rates: DataFrame, seed: int = 7, default_rate: float = 0.0,
                    key: str = "id") -> DataFrame:
    """Rows of ``points`` whose coin is below their cell's rate.

    ``rates`` has one row per cell (``geohash, rate``); cells without a row use
    ``default_rate`` (0 drops them). Adds columns ``rate`` and ``coin``.
    """
    if not (0.0 <= float(default_rate) <= 1.0):
        raise ValueError("default rate must be in [0, 1]")
    how = "inner" if default_rate == 0.0 else "left"
    joined = join_on_cell(points, rates.select("geohash", "rate"), how)
    rate = F.coalesce(F.col("rate"), F.lit(float(default_rate)))
    return (
        joined.withColumn("rate", rate)
        .withColumn("coin", hash_coin(F.col(key), seed))
        .where(F.col("coin") < F.col("rate"))
    )


def spatial_sample_rand(points: DataFrame, cells: DataFrame, fraction: float = 0.2,
                        seed: int = 7) -> DataFrame:
    """The same sample drawn with ``rand(seed)`` per row instead of a keyed coin.

    ``rand`` is seeded per partition, so the sample changes with partitioning and
    repeated rows are kept or dropped independently; kept for comparison with the
    keyed coin.
    """
    check_fraction(fraction)
    covered = join_on_cell(points, cells.select("geohash").distinct(), "left_semi")
    return covered.withColumn("coin", F.rand(seed)).where(F.col("coin") < F.lit(fraction))
