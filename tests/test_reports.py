"""Validation reports against a row-by-row recount of the same table."""

import math
import os
import tempfile

import pandas as pd
import pytest

from geostrata.plans import spatial
from geostrata.sources.tables import read_table


def _status(r) -> str:
    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    lon, lat = r["Pickup_longitude"], r["Pickup_latitude"]
    if missing(r["id"]):
        return "null_id"
    if missing(lon) or missing(lat):
        return "null_point"
    if not (-180 <= lon <= 180 and -90 <= lat <= 90):
        return "out_of_range"
    if missing(r["Trip_distance"]):
        return "null_distance"
    return "ok"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trip_validation_report_recount(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = read_table(spark, data_dir, "taxi_trips").select(
        "id", "Pickup_longitude", "Pickup_latitude", "Trip_distance")
    pdf = pd.DataFrame([r.asDict() for r in table.collect()],
                       columns=["id", "Pickup_longitude", "Pickup_latitude", "Trip_distance"])
    pdf["status"] = [_status(r) for _, r in pdf.iterrows()]
    want = {s: (len(g), g["id"].dropna().nunique()) for s, g in pdf.groupby("status")}

    quarantine = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "rejected")
    got = {r["status"]: (r["rows"], r["distinct_ids"])
           for r in spatial.trip_validation_report(spark, data_dir, quarantine_dir=quarantine).collect()}
    assert got == want
    assert sum(n for n, _ in got.values()) == len(pdf)
    kept = spark.read.parquet(quarantine)
    assert kept.count() == len(pdf) - want.get("ok", (0, 0))[0]
    assert kept.where("status = 'ok'").count() == 0
