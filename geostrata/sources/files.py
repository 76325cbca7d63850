"""Trips and zones as files: folders of CSV files and of GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostrata.sources.csv_lines import clean_line
from geostrata.sources.trips import SHORT_COLUMNS, TRIP_SCHEMA

SHORT_SCHEMA = T.StructType([TRIP_SCHEMA[name] for name in SHORT_COLUMNS])

_GEOMETRY = "struct<type:string,coordinates:string>"
_PROPERTIES = "map<string,string>"
_COLLECTION = f"features array<struct<geometry:{_GEOMETRY},properties:{_PROPERTIES}>>, geometry {_GEOMETRY}, properties {_PROPERTIES}"

# One column per line: no character separates or quotes fields.
_WHOLE_LINES = {"header": True, "sep": "\u0001", "quote": "", "escape": "\u0001", "mode": "PERMISSIVE"}


def read_trip_csv(spark: SparkSession, path: str, schema: T.StructType = TRIP_SCHEMA) -> DataFrame:
    """Trips of all CSV files below ``path``, by default with all 22 columns.

    Each file starts with a header; columns are matched by position, whatever their names.
    Fields that are empty or don't parse are null.
    """
    return spark.read.schema(schema).option("header", True).csv(path)


def stream_trip_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Data lines of trip CSV files as they arrive in folder ``path``: ``file_name`` and ``text``, without the headers."""
    reader = spark.readStream.schema("line string").options(**_WHOLE_LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(path).select(F.col("_metadata.file_name").alias("file_name"), clean_line(F.col("line")).alias("text"))


def read_zone_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Features of all GeoJSON files below ``path``: ``feature_id, geometry_type, coordinates, properties``.

    A file holds a feature collection or a single feature. Files are read whole, each by
    one task. A feature is named by its file and its place there.
    """
    files = spark.read.schema(_COLLECTION).option("multiLine", True).json(path)
    features = F.coalesce("features", F.array(F.struct("geometry", "properties")))
    placed = files.select(F.col("_metadata.file_path").alias("file"), F.posexplode(features).alias("place", "feature"))
    return placed.select(
        F.xxhash64("file", "place").alias("feature_id"), F.col("feature.geometry.type").alias("geometry_type"),
        F.col("feature.geometry.coordinates").alias("coordinates"), F.col("feature.properties").alias("properties"))
