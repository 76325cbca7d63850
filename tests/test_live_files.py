"""A live query over arriving files equals the batch estimate over the same lines."""

import os

import pytest
from pyspark.sql import functions as F

from geostrata.operators import sampling, stats
from geostrata.operators.join import with_geohash
from geostrata.plans import common
from geostrata.sources.csv_lines import bad_lines, good_trips
from geostrata.sources.tables import read_table
from geostrata.sources.trips import trip_points
from geostrata.streaming import live


@pytest.mark.parametrize("per_trigger", [None, 1])
def test_files_that_arrive_during_the_run_count_once(spark, tiny, tmp_path, per_trigger):
    rows = read_table(spark, tiny, "trip_csv_lines").orderBy("file_name", "line_no").collect()
    header, body = rows[0].line, [r.line for r in rows if r.line_no > 0] + ["too,few", "7"]  # made-up short lines
    parts = [body[i::5] for i in range(5)] + [[]]  # the last file has a header only
    folder, out = tmp_path / "in", str(tmp_path / "out")
    folder.mkdir()

    def arrive(i):
        (tmp_path / "new").write_bytes("\n".join([header, *parts[i], ""]).encode())
        os.rename(tmp_path / "new", folder / f"{i}.csv")

    cells = common.cover(spark, tiny).select("geohash").distinct()
    arrive(0)
    query = live.start(spark, str(folder), cells, out, files_per_trigger=per_trigger)
    arrive(1)
    query.processAllAvailable()
    arrive(2)
    live.finish(query)
    arrive(3)
    query = live.start(spark, str(folder), cells, out, files_per_trigger=per_trigger)  # from the checkpoint
    arrive(4)
    arrive(5)
    live.finish(query)
    got = live.estimates(spark, out).first()

    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate([header, *body])], "file_name string, line_no long, line string")
    sample = sampling.spatial_sample(with_geohash(trip_points(good_trips(lines))), cells)
    want = stats.estimators(stats.strata_stats(sample, 0.2), 0.2).first()
    assert (got.files, got.good_lines, got.bad_lines) == (5, good_trips(lines).count(), bad_lines(lines).count())
    assert got.n == want.n > 0
    for c in ("tau_sample", "est_total", "est_mean", "var_total", "se_mean"):
        assert got[c] == pytest.approx(want[c]), c
    assert spark.read.parquet(f"{out}/quarantine").count() == got.bad_lines > 0


def test_no_file_yet(spark, tiny, tmp_path):
    (tmp_path / "in").mkdir()
    query = live.start(spark, str(tmp_path / "in"), common.cover(spark, tiny).select("geohash").distinct(), str(tmp_path / "out"))
    live.finish(query)
    got = live.estimates(spark, str(tmp_path / "out")).first()
    assert (got.files, got.good_lines, got.n, got.est_mean) == (0, 0, 0, None)
