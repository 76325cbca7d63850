"""Per-cell sampling rates from a rate log.

The log may hold several rows per cell; the latest ``set_at`` wins. Cell keys
are normalised (surrounding white space removed, lower case) so that spelling
variants of one cell resolve together. A cell whose current rate is null or
outside (0, 1] has no valid rate: it is rejected, and older rows are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cell_key(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _latest(rates: DataFrame) -> DataFrame:
    """The current row per normalised cell (rows tied on ``set_at`` are copies)."""
    keyed = rates.withColumn("cell", cell_key(F.col("geohash")))
    latest = keyed.groupBy("cell").agg(F.max("set_at").alias("latest_at"))
    return keyed.join(latest, "cell").where(F.col("set_at") == F.col("latest_at"))


def _valid(rate) -> "F.Column":
    return rate.isNotNull() & (rate > 0) & (rate <= 1)


def current_rates(rates: DataFrame) -> DataFrame:
    """One row per cell with a valid current rate: ``geohash, rate, set_at``."""
    cur = _latest(rates)
    return (
        cur.where(_valid(F.col("rate")))
        .groupBy("cell")
        .agg(F.first("rate").alias("rate"), F.first("set_at").alias("set_at"))
        .select(F.col("cell").alias("geohash"), "rate", "set_at")
    )


def rejected_rates(rates: DataFrame) -> DataFrame:
    """Raw log rows of cells whose current rate is invalid, with the cell key."""
    cur = _latest(rates)
    bad_cells = cur.where(~F.coalesce(_valid(F.col("rate")), F.lit(False))).select("cell").distinct()
    keyed = rates.withColumn("cell", cell_key(F.col("geohash")))
    return keyed.join(bad_cells, "cell", "left_semi").select("cell", "geohash", "rate", "set_at")
