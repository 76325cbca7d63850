"""Streaming jobs agree with the same computation done in batch over the feed."""

import pytest
from pyspark.sql import functions as F

from geostrata.sources.tables import read_table
from geostrata.streaming import jobs

KEY = "geohash"


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _close(a, b, cols):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9, nan_ok=True), c
            else:
                assert x == y, c


@pytest.fixture(scope="module")
def batch_strata(spark, tiny):
    feed = read_table(spark, tiny, "trip_feed")
    cells = jobs._static_cells(spark, tiny, 30)
    kept = jobs.kept_rows(feed, cells, 0.2, 7, 30)
    v = F.col("Trip_distance")
    return kept.groupBy(KEY).agg(
        F.count(v).cast("double").alias("count"), F.sum(v).alias("sum"),
        F.avg(v).alias("mean"), F.var_samp(v).alias("var"))


def test_stream_state_equals_batch_aggregate(spark, tiny, batch_strata):
    cols = [KEY, "count", "sum", "mean", "var"]
    streamed = jobs.stream_strata_stats(spark, tiny)
    _close(_rows(streamed, cols), _rows(batch_strata, cols), cols)


def test_restart_from_checkpoint_gives_the_same_state(spark, tiny):
    cols = [KEY, "count", "sum", "mean", "var", "NhYbarh", "quantity"]
    full = jobs.stream_strata_stats(spark, tiny)
    resumed = jobs.stream_restart_resume(spark, tiny)
    _close(_rows(resumed, cols), _rows(full, cols), cols)


def test_stream_scan_lands_every_feed_row(spark, tiny):
    feed = read_table(spark, tiny, "trip_feed")
    landed = jobs.stream_scan(spark, tiny)
    cols = ["id", "feed_file", "arrived_at"]
    assert landed.count() == feed.count()
    assert landed.select(*cols).exceptAll(feed.select(*cols)).count() == 0


def test_upserted_table_equals_batch_figures(spark, tiny):
    feed = read_table(spark, tiny, "trip_feed")
    kept = jobs.kept_rows(feed, jobs._static_cells(spark, tiny, 30), 0.2, 7, 30)
    v = F.col("Trip_distance")
    want = kept.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count(v).alias("n_h"), F.sum(v).alias("sum"),
        F.sum(v * v).alias("sum_sq"), F.avg(v).alias("mean"), F.var_samp(v).alias("var"))
    got = jobs.strata_table_upsert(spark, tiny)
    cols = [KEY, "rows", "n_h", "sum", "sum_sq", "mean", "var"]
    assert got.count() == got.select(KEY).distinct().count()
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:3] == rb[:3]
        for x, y in zip(ra[3:], rb[3:]):
            if x is None or y is None:
                assert x is None and y is None
            else:
                assert x == pytest.approx(y, rel=1e-7, abs=1e-7)


def test_trigger_log_covers_every_arrival_file_once(spark, tiny):
    feed = read_table(spark, tiny, "trip_feed")
    files = feed.select("feed_file").distinct().count()
    log = jobs.stream_progress(spark, tiny)
    assert log.count() == files
    assert log.select("feed_file").distinct().count() == files
    per_file = {r["feed_file"]: r["count"] for r in feed.groupBy("feed_file").count().collect()}
    assert {r["feed_file"]: r["num_input_rows"] for r in log.collect()} == per_file
    totals = jobs.stream_trigger_metrics(spark, tiny).first()
    assert totals["triggers"] == files
    assert totals["input_rows"] == feed.count()
    assert totals["final_state_rows"] == jobs.stream_strata_stats(spark, tiny).count()
