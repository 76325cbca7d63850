"""Shared inputs of the jobs: tables of a data folder turned into job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geostrata.functions.geohash import check_bits
from geostrata.operators.cover import cover_index
from geostrata.operators.join import with_geohash
from geostrata.plans import stored
from geostrata.session import scratch_dir
from geostrata.sources.tables import read_table
from geostrata.sources.trips import trip_points
from geostrata.sources.zones import zone_shapes


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable zone features with their full edge lists."""
    return zone_shapes(read_table(spark, data_dir, "neighborhoods"))


def points(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Valid trips ``(id, lon, lat, Trip_distance, geohash)``."""
    return with_geohash(trip_points(trips(spark, data_dir)), bits=check_bits(bits))


def index(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """The cover index of the zone table at ``bits``, stored once per zone input.

    Zones are a fixed dimension table: their cover is derived once, written,
    and every join or sampling job reads the stored table (which also makes its
    broadcast size check a cheap scan).
    """
    check_bits(bits)
    nb = read_table(spark, data_dir, "neighborhoods")
    key = stored.input_key("cover_index", bits, inputs=nb)
    return stored.stored_table(spark, "cover", key, lambda: cover_index(zone_shapes(nb), bits))


def cover(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Cover rows ``feature_id, neighborhood, geohash, relation`` (from the stored index)."""
    return index(spark, data_dir, bits).select("feature_id", "neighborhood", "geohash", "relation")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def job_dir(spark: SparkSession, name: str) -> str:
    return scratch_dir(spark, name)
