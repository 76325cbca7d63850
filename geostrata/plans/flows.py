"""Trips between neighborhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.functions.geohash import with_geohash
from geostrata.operators.zone_lists import with_zone_matches
from geostrata.plans import common
from geostrata.sources.trips import in_range, valid_trips


def _named(points: DataFrame, index: DataFrame, bits: int, name: str) -> DataFrame:
    """Rows with ``lon, lat`` in a zone, and the different names of their zones in ``name``."""
    found = with_zone_matches(with_geohash(points, bits=bits), index).where("n_matches > 0")
    return found.withColumn(name, F.array_distinct(F.transform("matches", lambda m: m["neighborhood"]))).drop(
        "lon", "lat", "geohash", "candidates", "matches", "n_matches")


def zone_flows(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Trips and their mean distance for each pair of pickup and dropoff neighborhood.

    Each end looks up its cell's zones in a broadcast table, so trips are shuffled only as
    partial counts. A trip counts once for a pair of names, however many zones bear them.
    """
    lon, lat = F.col("Dropoff_doubleitude"), F.col("Dropoff_latitude")
    trips = valid_trips(common.trips(spark, data_dir)).where(lon.isNotNull() & lat.isNotNull() & in_range(lon, lat))
    index = common.index(spark, data_dir, bits)
    ends = trips.select(F.col("Pickup_longitude").alias("lon"), F.col("Pickup_latitude").alias("lat"),
                        lon.alias("to_lon"), lat.alias("to_lat"), "Trip_distance")
    started = _named(ends, index, bits, "pickups").withColumnsRenamed({"to_lon": "lon", "to_lat": "lat"})
    pairs = _named(started, index, bits, "dropoffs").select("Trip_distance", "dropoffs", F.explode("pickups").alias("pickup_neighborhood"))
    return pairs.select("Trip_distance", "pickup_neighborhood", F.explode("dropoffs").alias("dropoff_neighborhood")).groupBy(
        "pickup_neighborhood", "dropoff_neighborhood").agg(F.count(F.lit(1)).alias("trips"), F.avg("Trip_distance").alias("mean_distance"))
