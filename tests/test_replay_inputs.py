"""Replays and stored tables when their inputs are empty, change, or are read in two parts."""

from threading import Barrier, Event

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geostrata.plans import spatial
from geostrata.sources.csv_lines import parse_lines, split_fields
from geostrata.streaming import jobs, replay as replays, reports
from geostrata.streaming.replay import FEED_SCHEMA, Replay, feed_replay


@pytest.fixture()
def small(spark, tiny, tmp_path):
    """A folder with the zones and the first five arrival files of the feed."""
    feed = spark.read.parquet(f"{tiny}/trip_feed.parquet")
    files = [r[0] for r in feed.select("feed_file").distinct().orderBy("feed_file").limit(5).collect()]
    feed.where(F.col("feed_file").isin(files)).write.parquet(f"{tmp_path}/trip_feed.parquet")
    spark.read.parquet(f"{tiny}/neighborhoods.parquet").write.parquet(f"{tmp_path}/neighborhoods.parquet")
    return str(tmp_path), files


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_row_arrives_once_and_in_order(spark, small):
    folder, files = small
    feed = spark.read.parquet(f"{folder}/trip_feed.parquet")
    assert rows(jobs.stream_scan(spark, folder).select("id", "feed_file")) == rows(feed.select("id", "feed_file"))
    per_file = dict(feed.groupBy("feed_file").count().collect())
    assert [r.num_input_rows for r in jobs.stream_progress(spark, folder).orderBy("batch_id").collect()] == [per_file[f] for f in files]


@pytest.mark.parametrize("at", [0, 4])
def test_a_stopped_stream_ends_like_an_unbroken_one(spark, small, at):
    folder, files = small
    whole = {r.geohash: r["count"] for r in jobs.stream_strata_stats(spark, folder).collect()}
    again = {r.geohash: r["count"] for r in jobs.stream_restart_resume(spark, folder, stop_after=files[at]).collect()}
    assert whole and again == whole


def test_tables_are_whole_after_a_stop_at_the_last_file(spark, small):
    folder, files = small
    landed = jobs.feed_ingest_stream(spark, folder, stop_after=files[-1])
    feed = spark.read.parquet(f"{folder}/trip_feed.parquet")
    good = feed.where("lon between -180 and 180 and lat between -90 and 90 and Trip_distance is not null")
    assert rows(landed.select("id", "arrived_at")) == rows(good.select("id", "arrived_at"))
    upserted = jobs.strata_table_upsert(spark, folder, stop_after=files[-1])
    assert upserted.count() == jobs.stream_strata_stats(spark, folder).count() > 0


def test_a_slice_of_several_files_arrives_whole(spark, tmp_path):
    made_up = spark.range(400).selectExpr(
        "id", "-74D as lon", "40.7D as lat", "1D as Trip_distance", "timestamp'2026-02-02 07:00:00' as arrived_at",
        "nullif(int(id % 4), 3) as feed_file")
    replay, seen = feed_replay(spark, made_up, rows_per_file=20), []
    note = lambda batch, number: seen.append((number, *batch.agg(F.min("feed_file"), F.count("*")).first()))
    first = replay.run(replay.read_stream(), note, f"{tmp_path}/checkpoint", upto=1)
    assert [r["numInputRows"] for r in first] == [100, 100] and len(seen) == 2
    replay.run(replay.read_stream(), note, f"{tmp_path}/checkpoint")
    assert seen == [(0, None, 100), (1, 0, 100), (2, 1, 100), (3, 2, 100)]
    assert all(len(spark.read.parquet(f"{replay._folder}/arrived/{i:09d}").inputFiles()) > 1 for i in range(4))
    assert replay.run(replay.read_stream(), note, f"{tmp_path}/checkpoint") == []


@pytest.fixture(scope="module")
def few_trips(spark, tiny, tmp_path_factory):
    """Made-up trips in two arrival files and two id slices, and the zones."""
    folder = tmp_path_factory.mktemp("few")
    made_up = spark.range(99_990, 100_030).selectExpr(
        "id", "-73.98D as lon", "40.75D as lat", "1D as Trip_distance", "timestamp'2026-02-02 07:00:00' as arrived_at", "int(id % 2) as feed_file")
    made_up.write.parquet(f"{folder}/trip_feed.parquet")
    made_up.selectExpr("id", "lon as Pickup_longitude", "lat as Pickup_latitude", "Trip_distance").write.parquet(f"{folder}/taxi_trips.parquet")
    spark.read.parquet(f"{tiny}/neighborhoods.parquet").write.parquet(f"{folder}/neighborhoods.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.replay_stream_estimate,
    jobs.feed_validation_report,
    jobs.running_mean_by_trigger,
    reports.stream_busiest_zones,
    reports.stream_dedup_estimate,
    jobs.stream_restart_resume,
    jobs.stream_progress,
    jobs.stream_state_growth,
    jobs.stream_sampled_zone_estimate,
    jobs.stream_strata_stats,
    jobs.stream_stratified_estimate,
    jobs.stream_trigger_metrics,
    jobs.stream_zone_counts,
    jobs.stream_until_rows,
])
def test_a_small_state_has_one_partition(spark, few_trips, monkeypatch, job):
    found, run = [], Replay.run
    monkeypatch.setattr(jobs, "_FULL_RUNS", {})
    monkeypatch.setattr(Replay, "run", lambda *given, **named: found.append(run(*given, **named)) or found[-1])
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    assert job(spark, few_trips).count() > 0
    assert {o["numShufflePartitions"] for records in found for r in records for o in r["stateOperators"]} == {1}
    assert spark.conf.get("spark.sql.shuffle.partitions") == usual != "1"


def test_both_streams_of_the_deduplicated_estimate_run_at_once(spark, few_trips, monkeypatch):
    together, run = Barrier(2, timeout=60), Replay.run
    monkeypatch.setattr(jobs, "_FULL_RUNS", {})
    monkeypatch.setattr(Replay, "run", lambda *given, **named: together.wait() >= 0 and run(*given, **named))
    found = {r.deliveries: r[1:] for r in reports.stream_dedup_estimate(spark, few_trips).collect()}
    assert found["all"] == found["first"] and found["all"][0] > 0


def test_the_stream_looks_through_few_slices(spark, tmp_path):
    made_up = spark.range(60).selectExpr("id", "0D as lon", "0D as lat", "1D as Trip_distance", "timestamp'2026-02-02 07:00:00' as arrived_at",
                                         "int(id % 6) as feed_file")
    replay, seen = feed_replay(spark, made_up), []
    files = spark.read.schema(FEED_SCHEMA).option("recursiveFileLookup", True)
    look = lambda batch, number: seen.append(len(files.parquet(f"{replay._folder}/arriving").inputFiles()))
    replay.run(replay.read_stream(), look, f"{tmp_path}/checkpoint")
    assert len(seen) == 6 and max(seen) <= 2


def test_a_small_trigger_needs_no_shuffle_and_no_other_programs(spark, tmp_path):
    made_up = spark.range(60).selectExpr("id", "0D as lon", "0D as lat", "1D as Trip_distance", "timestamp'2026-02-02 07:00:00' as arrived_at",
                                         "int(id % 3) as feed_file")
    replay, stages, managers, counts = feed_replay(spark, made_up), [], [], []
    setting = "spark.sql.streaming.checkpointFileManagerClass"

    def note(batch, number):
        counts.append(sorted(r["count"] for r in batch.collect()))
        managers.append(batch.sparkSession.conf.get(setting, None))
        status = spark.sparkContext.statusTracker()
        jobs_run = status.getJobIdsForGroup(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        stages.extend(len(status.getJobInfo(j).stageIds) for j in jobs_run)

    agg = replay.read_stream().groupBy((F.col("id") % 2).alias("odd")).count()
    replay.run(agg, note, f"{tmp_path}/checkpoint", "complete", groups=2)
    assert counts == [[10, 10], [20, 20], [30, 30]]
    assert stages and set(stages) == {1}
    assert all(m and m.endswith("FileSystemBasedCheckpointFileManager") for m in managers)
    assert spark.conf.get(setting, None) is None


def test_the_list_of_read_files_gets_the_checkpoint_settings(spark, tmp_path, monkeypatch):
    setting, held = "spark.sql.streaming.checkpointFileManagerClass", []

    class Begun(Event):
        def set(self):
            held.append(spark.conf.get(setting, None))
            super().set()

    monkeypatch.setattr(replays, "Event", Begun)
    made_up = spark.range(4).selectExpr("id", "0D as lon", "0D as lat", "1D as Trip_distance", "timestamp'2026-02-02 07:00:00' as arrived_at",
                                        "int(id % 2) as feed_file")
    replay = feed_replay(spark, made_up)
    assert len(replay.run(replay.read_stream(), lambda batch, number: None, f"{tmp_path}/checkpoint")) == 2
    assert held[0] and held[0].endswith("FileSystemBasedCheckpointFileManager")
    assert spark.conf.get(setting, None) is None


def test_a_trigger_writes_no_marker_file(spark, tmp_path):
    jobs._versions(str(tmp_path))(spark.range(3), 0)
    assert spark.read.parquet(f"{tmp_path}/batch_id=0").count() == 3
    assert not (tmp_path / "batch_id=0" / "_SUCCESS").exists()


def test_the_stream_stops_at_the_file_that_reaches_the_limit(spark, small):
    folder, files = small
    per_file = dict(spark.read.parquet(f"{folder}/trip_feed.parquet").groupBy("feed_file").count().collect())
    found = jobs.stream_until_rows(spark, folder, per_file[files[0]] + 1).first()
    assert (found.last_file, found.rows_seen) == (files[1], per_file[files[0]] + per_file[files[1]])


def test_an_empty_feed_gives_an_empty_result(spark, tiny, tmp_path):
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{tmp_path}/trip_feed.parquet")
    assert jobs.stream_scan(spark, str(tmp_path)).count() == 0


def test_a_replaced_zone_file_is_a_new_input(spark, tiny, tmp_path):
    zones = pq.read_table(f"{tiny}/neighborhoods.parquet")
    counts = []
    for part in (zones, zones.take(list(range(0, len(zones), 5)))):
        pq.write_table(part, tmp_path / "neighborhoods.parquet")
        counts.append(spatial.zone_cover(spark, str(tmp_path)).select("feature_id").distinct().count())
    assert counts[0] > 2 * counts[1] > 0


def test_first_deliveries_count_even_if_bad(spark, tiny, tmp_path):
    made_up = "(1,null,40.7,1.0,timestamp'2026-02-02 07:00:00',0),(1,-74.0,40.7,1.0,timestamp'2026-02-02 07:01:00',1)"
    (spark.sql(f"select * from values {made_up}").toDF(*FEED_SCHEMA.names)
     .select(*(F.col(f.name).cast(f.dataType) for f in FEED_SCHEMA)).write.parquet(f"{tmp_path}/trip_feed.parquet"))
    assert rows(jobs.feed_validation_report(spark, str(tmp_path))) == [(0, "null_point", 1), (1, "redelivery", 1)]


def test_fields_with_open_quotes_and_odd_numbers(spark):
    fields = lambda text: spark.range(1).select(split_fields(F.lit(text))).first()[0]
    assert fields('a,"1,250.00",,b') == ["a", "1,250.00", "", "b"]
    assert fields(',x,5" wide, yes') == ["", "x", '5" wide, yes']
    line = lambda distance: ",".join(["7", "1", "", "", "N", "1", "-74.0", "40.7", "", "", "1", distance, *[""] * 10])
    given = ["1.5", "NaN", "1.38d", "1e1"]
    lines = spark.createDataFrame([("f", i, line(d)) for i, d in enumerate(given, 1)], "file_name string, line_no long, line string")
    assert [r.reason for r in parse_lines(lines).orderBy("line_no").collect()] == [None, "bad_distance", "bad_distance", None]


def test_slices_of_large_ids(spark, tmp_path):
    big = (1 << 53) + 3001
    spark.createDataFrame([(big,), (big + 1,), (-1,)], "id long").write.parquet(f"{tmp_path}/taxi_trips.parquet")
    found = {r.min_id: r.batch_no for r in spatial.id_range_slice(spark, str(tmp_path), 1).collect()}
    assert found == {big: big, big + 1: big + 1, -1: -1}
