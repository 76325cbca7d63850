"""The static join job over files as they are delivered, without any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostrata.functions.geohash import check_bits, with_geohash
from geostrata.operators.cover import cover_index
from geostrata.operators.join import spatial_join
from geostrata.plans.common import job_dir, write_table
from geostrata.sources.files import SHORT_SCHEMA, read_trip_csv, read_zone_geojson
from geostrata.sources.trips import in_range
from geostrata.sources.zones import zone_shapes


def zone_report(spark: SparkSession, trips_path: str, zones_path: str, bits: int = 30) -> DataFrame:
    """Trips and their mean distance per neighborhood name, from short trip CSV files and GeoJSON zones.

    Short files have no ids, so every trip with a point counts. How rows are dealt over
    files doesn't matter.
    """
    lon, lat = F.col("Pickup_longitude"), F.col("Pickup_latitude")
    trips = read_trip_csv(spark, trips_path, SHORT_SCHEMA).where(lon.isNotNull() & lat.isNotNull() & in_range(lon, lat))
    points = with_geohash(trips.select(lon.alias("lon"), lat.alias("lat"), "Trip_distance"), bits=check_bits(bits))
    cover = write_table(cover_index(zone_shapes(read_zone_geojson(spark, zones_path)), bits), job_dir(spark, "file_cover"))
    return spatial_join(points, cover).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("Trip_distance").alias("mean_distance"))
