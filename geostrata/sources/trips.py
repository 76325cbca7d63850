"""Trip records: the 22-column trip schema, validation and the point view.

Trips arrive with every field nullable and dirty (null or swapped coordinates,
missing ids, bad distances). A trip is *valid* for spatial work when its id and
pickup point are present and the point lies in [-180, 180] x [-90, 90]; all
other columns pass through untouched. Validation is a column expression, so it
is evaluated inside the scan's codegen stage and pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 22 trip columns in file order with their types (dropoff longitude keeps
# its historical misspelling).
TRIP_FIELDS = [
    ("id", T.LongType()),
    ("vendorId", T.StringType()),
    ("lpep_pickup_datetime", T.StringType()),
    ("Lpep_dropoff_datetime", T.StringType()),
    ("Store_and_fwd_flag", T.StringType()),
    ("RateCodeID", T.IntegerType()),
    ("Pickup_longitude", T.DoubleType()),
    ("Pickup_latitude", T.DoubleType()),
    ("Dropoff_doubleitude", T.DoubleType()),
    ("Dropoff_latitude", T.DoubleType()),
    ("Passenger_count", T.IntegerType()),
    ("Trip_distance", T.DoubleType()),
    ("Fare_amount", T.StringType()),
    ("Extra", T.StringType()),
    ("MTA_tax", T.StringType()),
    ("Tip_amount", T.StringType()),
    ("Tolls_amount", T.StringType()),
    ("Ehail_fee", T.StringType()),
    ("improvement_surcharge", T.StringType()),
    ("Total_amount", T.DoubleType()),
    ("Payment_type", T.IntegerType()),
    ("Trip_type", T.IntegerType()),
]
TRIP_COLUMNS = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Short point schema: vendor, pickup point and distance.
SHORT_COLUMNS = ["vendorId", "Pickup_longitude", "Pickup_latitude", "Trip_distance"]


def id_slice(rows_per_slice: int) -> Column:
    """``floor(id / R)`` in whole numbers, exact for ids of any size."""
    r = int(rows_per_slice)
    return F.expr(f"(id - pmod(id, {r}L)) div {r}L")


def in_range(lon: Column, lat: Column) -> Column:
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)


def point_ok(id_: Column, lon: Column, lat: Column) -> Column:
    """Id and point present, point in range; the null checks make it false, never null."""
    return id_.isNotNull() & lon.isNotNull() & lat.isNotNull() & in_range(lon, lat)


def trip_status() -> Column:
    """First validation outcome that applies to a trip row."""
    lon, lat = F.col("Pickup_longitude"), F.col("Pickup_latitude")
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(lon.isNull() | lat.isNull(), "null_point")
        .when(~in_range(lon, lat), "out_of_range")
        .when(F.col("Trip_distance").isNull(), "null_distance")
        .otherwise("ok")
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips usable for spatial work; repeated rows are kept."""
    return trips.where(point_ok(F.col("id"), F.col("Pickup_longitude"), F.col("Pickup_latitude")))


def trip_points(trips: DataFrame) -> DataFrame:
    """Valid trips as ``(id, lon, lat, Trip_distance)``, the common point view."""
    return valid_trips(trips).select(
        "id",
        F.col("Pickup_longitude").alias("lon"),
        F.col("Pickup_latitude").alias("lat"),
        "Trip_distance",
    )


def feed_points(feed: DataFrame, *extra: str) -> DataFrame:
    """Valid rows of a trip feed ``(id, lon, lat, Trip_distance, ...)``."""
    ok = point_ok(F.col("id"), F.col("lon"), F.col("lat"))
    return feed.where(ok).select("id", "lon", "lat", "Trip_distance", *extra)


def short_points(trips: DataFrame) -> DataFrame:
    """Valid trips projected to the short point schema plus a point struct."""
    return valid_trips(trips).select(
        "id",
        "vendorId",
        F.col("Pickup_longitude").alias("lon"),
        F.col("Pickup_latitude").alias("lat"),
        F.struct(F.col("Pickup_longitude").alias("x"), F.col("Pickup_latitude").alias("y")).alias("point"),
        "Trip_distance",
    )
