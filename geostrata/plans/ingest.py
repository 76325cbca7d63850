"""Ingest jobs for raw trip CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geostrata.plans import common
from geostrata.sources.csv_lines import bad_lines, good_trips, header_audit
from geostrata.sources.tables import read_table


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw trip CSV file with its header, schema match, data lines and CRLF use."""
    return header_audit(read_table(spark, data_dir, "trip_csv_lines"))


def csv_trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw trip CSV lines by position; write typed trips and a quarantine
    of bad lines (file, line number, reason); return the typed trips table."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    out = out_dir or common.job_dir(spark, "csv_trip_ingest")
    common.write_table(bad_lines(lines), f"{out}/quarantine")
    return common.write_table(good_trips(lines), f"{out}/trips")
