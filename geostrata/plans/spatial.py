"""Batch spatial jobs: cells, covers and the point-in-zone join.

Each function takes a session and a folder of input tables and returns a
DataFrame; parameters default to 30-bit cells. Inputs are the trip table
(``taxi_trips``) and the zone features (``neighborhoods``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostrata.functions.geohash import check_bits, with_geohash
from geostrata.operators import cover as cov
from geostrata.operators.join import cell_candidates as _candidates
from geostrata.operators.join import covered_points, spatial_join as _spatial_join
from geostrata.operators.recall import recall
from geostrata.operators.zone_lists import with_zone_matches
from geostrata.plans import common
from geostrata.sources.tables import read_table
from geostrata.sources.trips import id_slice, short_points, trip_status, valid_trips
from geostrata.sources.zones import zone_parts, zone_quarantine, zone_validation


def geohash_encode(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Every valid trip row with its pickup geohash cell at ``bits`` precision."""
    v = valid_trips(common.trips(spark, data_dir)).select("id", "Pickup_longitude", "Pickup_latitude")
    return with_geohash(v, "Pickup_longitude", "Pickup_latitude", check_bits(bits))


def trip_point_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips in the short point schema: vendor, lon, lat, point, distance."""
    return short_points(common.trips(spark, data_dir))


def id_range_slice(spark: SparkSession, data_dir: str, rows_per_slice: int = 3000) -> DataFrame:
    """Replay slices ``batch_no = floor(id / R)`` with their row and id counts."""
    t = common.trips(spark, data_dir).where(F.col("id").isNotNull())
    return t.groupBy(id_slice(rows_per_slice).alias("batch_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def zone_cover(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Cover rows ``feature_id, neighborhood, geohash, relation``."""
    return common.cover(spark, data_dir, bits)


def cover_distinct(spark: SparkSession, data_dir: str, bits: int = 30, fraction: float = 0.2) -> DataFrame:
    """Distinct covered cells with the features they cover and the sampling rate."""
    return cov.cover_distinct(common.cover(spark, data_dir, bits), fraction)


def cell_candidates(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Filter step: (trip row, feature) pairs whose cover holds the trip's cell."""
    pairs = _candidates(common.points(spark, data_dir, bits), common.index(spark, data_dir, bits))
    return pairs.select("id", "feature_id", "geohash", "relation")


def spatial_join(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """(trip row, feature) pairs with the pickup point inside the feature."""
    pairs = _spatial_join(common.points(spark, data_dir, bits), common.index(spark, data_dir, bits))
    return pairs.select("id", "feature_id", "neighborhood")


def cover_semi_join(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Valid trip rows whose cell is in some zone's cover (no polygon test)."""
    rows = covered_points(common.points(spark, data_dir, bits), common.cover(spark, data_dir, bits))
    return rows.select("id", "geohash", "Trip_distance")


def zone_counts(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Trips per exact neighborhood name from the spatial join."""
    return spatial_join(spark, data_dir, bits).groupBy("neighborhood").agg(F.count(F.lit(1)).alias("trips"))


def zone_group_count(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Number of neighborhood names with at least one trip."""
    return zone_counts(spark, data_dir, bits).agg(F.count(F.lit(1)).alias("groups"))


def zone_trip_topn(spark: SparkSession, data_dir: str, bits: int = 30, n: int = 10) -> DataFrame:
    """The ten busiest neighborhood names, ties broken by name."""
    top = zone_counts(spark, data_dir, bits).orderBy(F.desc("trips"), F.asc("neighborhood")).limit(n)
    w = Window.orderBy(F.desc("trips"), F.asc("neighborhood"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "neighborhood", "trips")


def geohash_counts(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Valid trip rows per pickup cell (and those with a distance)."""
    return common.points(spark, data_dir, bits).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("trips"), F.count("Trip_distance").alias("with_distance")
    )


def zone_cover_stats(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Per zone feature: cells wholly inside, boundary cells and polygon parts."""
    shapes = common.shapes(spark, data_dir)
    per = common.cover(spark, data_dir, bits).groupBy("feature_id").agg(
        F.count(F.when(F.col("relation") == "Within", 1)).alias("within_cells"),
        F.count(F.when(F.col("relation") == "Intersects", 1)).alias("intersects_cells"),
    )
    return shapes.select("feature_id", "neighborhood", "parts").join(per, "feature_id", "left").select(
        "feature_id",
        "neighborhood",
        F.coalesce("within_cells", F.lit(0)).alias("within_cells"),
        F.coalesce("intersects_cells", F.lit(0)).alias("intersects_cells"),
        F.col("parts").cast("int").alias("parts"),
    )


def trip_validation_report(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Trip rows per validation outcome; rejected rows are kept in a quarantine table."""
    t = common.trips(spark, data_dir).withColumn("status", trip_status())
    path = quarantine_dir or common.job_dir(spark, "trip_quarantine")
    common.write_table(t.where(F.col("status") != "ok"), path)
    return t.groupBy("status").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("distinct_ids"))


def zone_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone feature classified as usable ('zone') or rejected with a reason."""
    return zone_validation(read_table(spark, data_dir, "neighborhoods"))


def zone_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the zone table (one row per feature part with its edges) and a
    quarantine of unusable features; return the zone table."""
    nb = read_table(spark, data_dir, "neighborhoods")
    out = out_dir or common.job_dir(spark, "zone_ingest")
    common.write_table(zone_quarantine(nb), f"{out}/quarantine")
    return common.write_table(zone_parts(nb), f"{out}/zones")


def zone_cover_flat(spark: SparkSession, data_dir: str, bits: int = 30, out_dir: str | None = None) -> DataFrame:
    """Write and return the name-level cover: one row per (neighborhood, cell)."""
    flat = cov.cover_flat(common.cover(spark, data_dir, bits))
    return common.write_table(flat, out_dir or common.job_dir(spark, "zone_cover_flat"))


def trip_cell_enrich(spark: SparkSession, data_dir: str, bits: int = 30, out_dir: str | None = None) -> DataFrame:
    """Write valid trips (all columns) with their pickup cell; return id, geohash, distance."""
    v = valid_trips(common.trips(spark, data_dir))
    enriched = with_geohash(v, "Pickup_longitude", "Pickup_latitude", check_bits(bits))
    written = common.write_table(enriched, out_dir or common.job_dir(spark, "trip_cells"))
    return written.select("id", "geohash", "Trip_distance")


def stage_counts(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Row counts after each step of the static join job, as one row.

    Trips are joined once and counted by the set of names that hold them; all other
    figures come from those few rows.
    """
    index = common.index(spark, data_dir, bits)
    pts = with_zone_matches(common.points(spark, data_dir, bits), index)
    by_names = pts.groupBy(F.transform("matches", lambda m: m["neighborhood"]).alias("names")).agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count(F.when(F.col("candidates") > 0, 1)).alias("covered_rows"),
        F.sum("candidates").alias("candidate_pairs"),
        F.sum("n_matches").alias("matches"),
    )
    sums = [c for c in by_names.columns if c != "names"]
    first = F.coalesce("pos", F.lit(0)) == 0  # each set's figures count once, however many names it has
    trips = by_names.select(*sums, F.posexplode_outer("names").alias("pos", "name")).agg(
        *(F.coalesce(F.sum(F.when(first, F.col(c))), F.lit(0)).alias(c) for c in sums), F.countDistinct("name").alias("matched_names"))
    found = trips
    for part in (common.trips(spark, data_dir).agg(F.count(F.lit(1)).alias("input_rows")),
                 common.shapes(spark, data_dir).agg(F.countDistinct("feature_id").alias("zone_features")),
                 index.agg(F.count(F.lit(1)).alias("cover_rows"))):
        found = found.join(F.broadcast(part))  # one row each
    return found.select("input_rows", "valid_rows", "zone_features", "cover_rows", "covered_rows", "candidate_pairs", "matches",
                        "matched_names")


def cover_size_by_precision(spark: SparkSession, data_dir: str, precisions: tuple[int, ...] = (20, 25, 30, 35)) -> DataFrame:
    """Cover rows, distinct cells and 'Within' rows for each precision."""
    out = None
    for bits in precisions:
        c = common.cover(spark, data_dir, bits).agg(
            F.lit(int(bits)).alias("bits"),
            F.count(F.lit(1)).alias("cover_rows"),
            F.countDistinct("geohash").alias("distinct_cells"),
            F.count(F.when(F.col("relation") == "Within", 1)).alias("within_rows"),
        )
        out = c if out is None else out.unionByName(c)
    return out


def cover_vs_zone_gap(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """How many covered trip rows are not inside any zone (cover-only rows)."""
    pts = with_zone_matches(common.points(spark, data_dir, bits), common.index(spark, data_dir, bits))
    agg = pts.agg(
        F.count(F.when(F.col("candidates") > 0, 1)).alias("covered_rows"),
        F.count(F.when(F.col("n_matches") > 0, 1)).alias("inside_rows"),
    )
    return agg.select("covered_rows", "inside_rows",
                      (F.col("covered_rows") - F.col("inside_rows")).alias("cover_only_rows"))


def cover_recall(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """The share of valid trips inside a zone whose own cover lacks their cell; a right cover misses none."""
    return recall(common.points(spark, data_dir, bits), common.shapes(spark, data_dir), common.cover(spark, data_dir, bits))
