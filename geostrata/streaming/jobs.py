"""Streaming jobs over the trip feed (and an id-range replay of the trip table).

The feed is replayed one arrival file per trigger (see :mod:`.replay`). Rows are
*kept* when their id and point are valid, their 30-bit cell lies in the zone
cover and their keyed coin is below f; every delivery counts, and a redelivered
tuple has the same coin, so it is kept in every delivery or in none. Per-cell
statistics are Spark streaming aggregations in complete output mode; after each
trigger the complete result is written as a version named by the batch id, which
makes reruns of a batch idempotent and lets reports read the state at any trigger.
Static inputs (the cover) are written once per run and broadcast to every batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geostrata.functions.coin import hash_coin
from geostrata.functions.geohash import check_bits, with_geohash
from geostrata.operators import stats as st
from geostrata.operators.cell_join import join_on_cell
from geostrata.operators.join import spatial_join
from geostrata.operators.partials import PARTIALS, cell_partials, merged
from geostrata.operators.prefix import running_sums
from geostrata.operators.sampling import check_fraction
from geostrata.plans import common, stored
from geostrata.sources.tables import read_table
from geostrata.sources.trips import feed_points, in_range
from geostrata.streaming.replay import Replay, feed_replay, id_slice_replay
from geostrata.streaming.runner import progress_rows


# ---------------------------------------------------------------- inputs


def _feed(spark: SparkSession, data_dir: str) -> Replay:
    return feed_replay(spark, read_table(spark, data_dir, "trip_feed"))


def _static_index(spark: SparkSession, data_dir: str, bits: int) -> DataFrame:
    """The stored cover index; every micro-batch broadcasts this small scan."""
    return common.index(spark, data_dir, bits)


def _static_cells(spark: SparkSession, data_dir: str, bits: int) -> DataFrame:
    """The stored distinct covered cells (no per-batch distinct aggregation)."""
    nb = read_table(spark, data_dir, "neighborhoods")
    key = stored.input_key("covered_cells", bits, inputs=nb)
    return stored.stored_table(spark, "cells", key,
                               lambda: common.index(spark, data_dir, bits).select("geohash").distinct().coalesce(1))


def kept_rows(stream: DataFrame, cells: DataFrame, fraction: float, seed: int, bits: int,
              *extra: str) -> DataFrame:
    """Valid rows in a covered cell whose keyed coin is below ``fraction``.

    ``cells`` lists the covered cells once each.
    """
    f = check_fraction(fraction)
    pts = with_geohash(feed_points(stream, *extra), bits=check_bits(bits), staged=False)
    covered = join_on_cell(pts, cells, "left_semi")
    return covered.where(hash_coin(F.col("id"), seed) < F.lit(f))


def _cell_aggregate(kept: DataFrame) -> DataFrame:
    v = F.col("Trip_distance")
    return kept.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n_h"),
        F.sum(v).alias("sum"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var"),
    )


#: The checkpoint tells which triggers are complete, so their folders need no marker file.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _versions(out: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.options(**_NO_MARKER).mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


_STATE_SCHEMA = "batch_id bigint, geohash string, rows bigint, n_h bigint, sum double, mean double, var double"


def _read_versions(spark: SparkSession, out: str, records: list[dict], schema: str | StructType) -> DataFrame:
    if not records:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(out)


def _strata_from_state(state: DataFrame, fraction: float) -> DataFrame:
    terms = st.strata_terms(fraction, F.col("mean"), F.col("var"), F.col("n_h").cast("double"))
    return state.select(
        "geohash", "mean", "var", "sum", F.col("n_h").cast("double").alias("count"),
        terms["NhYbarh"].alias("NhYbarh"), terms["quantity"].alias("quantity"),
    )


class StrataRun:
    """One run of the sampled per-cell statistics stream and what it wrote."""

    def __init__(self, spark: SparkSession, replay: Replay, records: list[dict], out: str, fraction: float):
        self.spark, self.replay, self.records, self.out, self.fraction = spark, replay, records, out, fraction

    def state(self) -> DataFrame:
        """Complete per-cell state after every trigger, tagged with ``batch_id``."""
        return _read_versions(self.spark, f"{self.out}/state", self.records, _STATE_SCHEMA)

    def state_at(self, batch_id: int) -> DataFrame:
        return self.state().where(F.col("batch_id") == F.lit(int(batch_id))).drop("batch_id")

    def final_state(self) -> DataFrame:
        last = self.records[-1]["batchId"] if self.records else -1
        return self.state_at(last)

    def slices(self) -> DataFrame:
        """``batch_id -> slice value`` (one slice per trigger, in order) with input rows."""
        rows = [(int(r["batchId"]), self.replay.slices[int(r["batchId"])], int(r.get("numInputRows") or 0))
                for r in self.records]
        dtype = self.replay.schema[self.replay.slice_col].dataType.simpleString()
        return self.spark.createDataFrame(rows, f"batch_id bigint, slice {dtype}, input_rows bigint")


# Completed full runs of the per-cell stream in this process, by session, replayed
# rows and parameters. The reports below (final statistics, estimates, running means,
# state growth, trigger log) all read one run's written per-trigger state and
# progress log instead of replaying the same stream again.
_FULL_RUNS: dict[tuple, StrataRun] = {}


def strata_run(spark: SparkSession, data_dir: str, replay: Replay | None = None, fraction: float = 0.2,
               seed: int = 7, bits: int = 30) -> StrataRun:
    """The complete run of the per-cell stream over a replay, run once per session."""
    replay = replay or _feed(spark, data_dir)
    zones = stored.input_key(inputs=read_table(spark, data_dir, "neighborhoods"))
    key = (spark.sparkContext.applicationId, zones, replay.key, float(fraction), int(seed), int(bits))
    if key not in _FULL_RUNS:
        _FULL_RUNS[key] = run_strata(spark, data_dir, replay, fraction, seed, bits)
    return _FULL_RUNS[key]


def run_strata(spark: SparkSession, data_dir: str, replay: Replay | None = None, fraction: float = 0.2,
               seed: int = 7, bits: int = 30, upto: int | None = None, resume_from: StrataRun | None = None) -> StrataRun:
    """Run (or resume) the sampled per-cell statistics stream in complete mode, up to the slice at position ``upto``."""
    replay = replay or _feed(spark, data_dir)
    out = resume_from.out if resume_from else common.job_dir(spark, "strata_stream")
    cells = _static_cells(spark, data_dir, bits)
    agg = _cell_aggregate(kept_rows(replay.read_stream(), cells, fraction, seed, bits))
    records = replay.run(agg, _versions(f"{out}/state"), f"{out}/checkpoint", "complete", upto, groups=cells.count())
    if resume_from:
        records = resume_from.records + records
    by_batch = {r["batchId"]: r for r in records}
    run = StrataRun(spark, replay, [by_batch[k] for k in sorted(by_batch)], out, fraction)
    progress_rows(spark, run.records).write.mode("overwrite").parquet(f"{out}/progress")
    return run


# ---------------------------------------------------------------- per-cell statistics


def stream_strata_stats(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30) -> DataFrame:
    """Per-cell statistics of the sampled feed, complete output after the last trigger."""
    return _strata_from_state(strata_run(spark, data_dir, None, fraction, seed, bits).final_state(), fraction)


def stream_stratified_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                               bits: int = 30) -> DataFrame:
    """Final stratified estimates from the sampled feed's per-cell statistics."""
    run = strata_run(spark, data_dir, None, fraction, seed, bits)
    return st.estimators(_strata_from_state(run.final_state(), fraction), fraction)


def replay_stream_estimate(spark: SparkSession, data_dir: str, rows_per_slice: int = 100000,
                           fraction: float = 0.2, seed: int = 7, bits: int = 30) -> DataFrame:
    """Replay the trip table as id-range slices, one per trigger, and estimate
    from the sampled stream."""
    replay = id_slice_replay(spark, read_table(spark, data_dir, "taxi_trips"), rows_per_slice)
    run = strata_run(spark, data_dir, replay, fraction, seed, bits)
    return st.estimators(_strata_from_state(run.final_state(), fraction), fraction)


def stream_restart_resume(spark: SparkSession, data_dir: str, stop_after: int | None = None,
                          fraction: float = 0.2, seed: int = 7, bits: int = 30) -> DataFrame:
    """Stop the per-cell statistics stream after arrival file ``stop_after`` (default:
    the middle one), restart it from the same checkpoint and run to the end."""
    replay = _feed(spark, data_dir)
    k = (len(replay.slices) - 1) // 2 if stop_after is None else replay.last_upto(stop_after)
    first = run_strata(spark, data_dir, replay, fraction, seed, bits, upto=k)
    final = run_strata(spark, data_dir, replay, fraction, seed, bits, resume_from=first)
    return _strata_from_state(final.final_state(), fraction)


def _trigger_totals(run: StrataRun) -> DataFrame:
    """Per trigger: the slice, input rows and totals of the complete state."""
    totals = run.state().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.sum("rows").alias("kept_total"),
        F.sum("n_h").alias("n_k"),
        F.sum("sum").alias("tau_k"),
    )
    return run.slices().join(totals, "batch_id", "left").select(
        "batch_id", "slice", "input_rows",
        F.coalesce("state_rows", F.lit(0)).alias("state_rows"),
        F.coalesce("kept_total", F.lit(0)).alias("kept_total"),
        F.coalesce("n_k", F.lit(0)).alias("n_k"),
        F.coalesce("tau_k", F.lit(0.0)).alias("tau_k"),
    )


def running_mean_by_trigger(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                            bits: int = 30) -> DataFrame:
    """Estimated mean after each trigger: of the state at that trigger, and the
    never-reset accumulation of states over triggers."""
    run = strata_run(spark, data_dir, None, fraction, seed, bits)
    per = _trigger_totals(run)
    cum = running_sums(per.select("batch_id", "slice", "n_k", "tau_k"), "batch_id", ["n_k", "tau_k"])
    return cum.select(
        F.col("slice").cast("int").alias("feed_file"),
        F.col("n_k").cast("long").alias("n_k"),
        F.col("tau_k").cast("double").alias("tau_k"),
        F.when(F.col("n_k") > 0, F.col("tau_k") / F.col("n_k")).alias("mean_at_trigger"),
        F.when(F.col("n_k_cum") > 0, F.col("tau_k_cum") / F.col("n_k_cum")).alias("mean_over_triggers"),
    )


def stream_state_growth(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30) -> DataFrame:
    """Per trigger: input rows, kept rows, cells held in state and cells updated."""
    run = strata_run(spark, data_dir, None, fraction, seed, bits)
    per = _trigger_totals(run)
    prev = per.select((F.col("batch_id") + 1).alias("batch_id"), F.col("kept_total").alias("kept_before"))
    state = run.state().select("batch_id", "geohash", "rows")
    before = state.select((F.col("batch_id") + 1).alias("batch_id"), "geohash", F.col("rows").alias("rows_before"))
    changed = (
        state.join(before, ["batch_id", "geohash"], "left")
        .where(F.col("rows_before").isNull() | (F.col("rows") != F.col("rows_before")))
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("cells_updated"))
    )
    return (
        per.join(prev, "batch_id", "left").join(changed, "batch_id", "left")
        .select(
            F.col("slice").cast("int").alias("feed_file"),
            F.col("input_rows").cast("long").alias("input_rows"),
            (F.col("kept_total") - F.coalesce("kept_before", F.lit(0))).cast("long").alias("kept_rows"),
            F.col("state_rows").cast("long").alias("state_rows"),
            F.coalesce("cells_updated", F.lit(0)).cast("long").alias("cells_updated"),
        )
    )


def stream_until_rows(spark: SparkSession, data_dir: str, max_rows: int = 999999, fraction: float = 0.2,
                      seed: int = 7, bits: int = 30) -> DataFrame:
    """Run the sampled stream until ``max_rows`` input rows have arrived, stop, and
    report the estimates at the trigger that reached it (or at the end)."""
    replay = _feed(spark, data_dir)
    run = run_strata(spark, data_dir, replay, fraction, seed, bits, upto=replay.first_reaching(max_rows))
    seen = sum(int(r.get("numInputRows") or 0) for r in run.records)
    last = run.records[-1] if run.records else None
    if last is None:
        return spark.createDataFrame([], "last_file int, rows_seen bigint, n bigint, tau_sample double, "
                                         "est_mean double, var_total double, se_mean double")
    est = st.estimators(_strata_from_state(run.state_at(last["batchId"]), fraction), fraction)
    return est.select(
        F.lit(int(run.replay.slices[last["batchId"]])).cast("int").alias("last_file"),
        F.lit(int(seen)).cast("long").alias("rows_seen"),
        "n", "tau_sample", "est_mean", "var_total", "se_mean",
    )


def stream_progress(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                    bits: int = 30) -> DataFrame:
    """The trigger log of the sampled stream: one progress row per trigger."""
    run = strata_run(spark, data_dir, None, fraction, seed, bits)
    log = spark.read.parquet(f"{run.out}/progress")
    return log.join(run.slices().select("batch_id", F.col("slice").cast("int").alias("feed_file")), "batch_id")


def stream_trigger_metrics(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                           bits: int = 30) -> DataFrame:
    """Run totals: triggers, input rows, summed trigger time and state rows updated."""
    log = stream_progress(spark, data_dir, fraction, seed, bits)
    return log.agg(
        F.count(F.lit(1)).alias("triggers"),
        F.sum("num_input_rows").alias("input_rows"),
        F.sum("trigger_ms").alias("total_trigger_ms"),
        F.sum("state_rows_updated").alias("state_rows_updated"),
        F.max("state_rows_total").alias("final_state_rows"),
        (F.sum("num_input_rows") * 1000.0 / F.sum("trigger_ms")).alias("rows_per_second"),
    )


# ---------------------------------------------------------------- row sinks


def _land(replay: Replay, rows: DataFrame, out: str, stop_after: int | None = None) -> DataFrame:
    """Lands the stream's rows, each trigger's in a folder of its own, which a rerun of the trigger replaces."""
    records = []
    if stop_after is not None:
        records = replay.run(rows, _versions(f"{out}/sink"), f"{out}/checkpoint", upto=replay.last_upto(stop_after))
    records += replay.run(rows, _versions(f"{out}/sink"), f"{out}/checkpoint")
    return _read_versions(replay.spark, f"{out}/sink", records, rows.schema).select(*rows.columns)


def stream_scan(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """Land the trip feed, read as a stream with its fixed schema (optionally stopping
    after file ``stop_after`` and resuming from the checkpoint)."""
    replay = _feed(spark, data_dir)
    return _land(replay, replay.read_stream(), common.job_dir(spark, "stream_scan"), stop_after)


def stream_geohash(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Each valid streamed trip with its pickup cell."""
    replay = _feed(spark, data_dir)
    pts = with_geohash(feed_points(replay.read_stream(), "feed_file"), bits=check_bits(bits))
    return _land(replay, pts.select("id", "feed_file", "geohash", "Trip_distance"), common.job_dir(spark, "stream_geohash"))


def stream_spatial_sample(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                          bits: int = 30) -> DataFrame:
    """Sampled streamed trips (stream-static join with the cover, keyed coin)."""
    out = common.job_dir(spark, "stream_sample")
    cells = _static_cells(spark, data_dir, bits)
    replay = _feed(spark, data_dir)
    kept = kept_rows(replay.read_stream(), cells, fraction, seed, bits, "feed_file")
    return _land(replay, kept.select("id", "feed_file", "geohash", "Trip_distance"), out)


def _bad_reason() -> F.Column:
    lon, lat = F.col("lon"), F.col("lat")
    return (
        F.when(lon.isNull() | lat.isNull(), "null_point")
        .when(~in_range(lon, lat), "out_of_range")
        .when(F.col("Trip_distance").isNull(), "null_distance")
    )


def feed_ingest_stream(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """Land valid feed rows in a table and bad rows in a quarantine with a reason.

    Each trigger overwrites its own batch folder in both outputs, so a batch rerun
    after a failure or restart replaces rather than repeats its rows.
    """
    replay = _feed(spark, data_dir)
    out = common.job_dir(spark, "feed_ingest")

    def land(df: DataFrame, batch_id: int) -> None:
        tagged = df.withColumn("reason", _bad_reason()).persist()
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out}/landed/batch_id={batch_id}")
        tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")
        tagged.unpersist()

    rows, records = replay.read_stream(), []
    if stop_after is not None:
        records = replay.run(rows, land, f"{out}/checkpoint", upto=replay.last_upto(stop_after))
    records += replay.run(rows, land, f"{out}/checkpoint")
    if not records:
        return spark.createDataFrame([], replay.schema)
    return spark.read.parquet(f"{out}/landed").select(*replay.schema.fieldNames())


def latest_rows(replay: Replay, agg: DataFrame, keys: list[str], out: str, groups: int | None = None) -> DataFrame:
    """The final row of each group of a streaming aggregation, of which every trigger writes only the changed ones."""
    records = replay.run(agg, _versions(f"{out}/updates"), f"{out}/checkpoint", "update", groups=groups)
    if not records:
        return replay.spark.createDataFrame([], agg.schema)
    others = [c for c in agg.columns if c not in keys]
    return (replay.spark.read.parquet(f"{out}/updates").groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("last"))
            .select(*keys, "last.*"))


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per arrival file and validation outcome.

    The stream's state has the earliest delivery of each id, valid or not, and the number of
    rows of each file and outcome; all valid deliveries but the earliest are redeliveries.
    """
    label = F.coalesce(_bad_reason(), F.lit("valid"))
    replay = _feed(spark, data_dir)
    both = replay.read_stream().select(
        "id", "arrived_at", "feed_file", label.alias("label"), F.explode(F.array(F.lit(True), F.lit(False))).alias("by_id"))
    keys = [F.when(F.col("by_id"), F.col("id")).alias("one"),
            *(F.when(~F.col("by_id"), F.col(c)).alias(f"of_{c}") for c in ("feed_file", "label"))]
    state = both.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct("arrived_at", "feed_file", "label")).alias("first"))
    final = latest_rows(replay, state, ["one", "of_feed_file", "of_label"], common.job_dir(spark, "feed_validation"))
    firsts = final.where("one is not null and first.label = 'valid'").groupBy("first.feed_file").agg(F.count(F.lit(1)).alias("ok"))
    files = final.where("one is null").select(F.col("of_feed_file").alias("feed_file"), F.col("of_label").alias("label"), "rows")
    ok = F.coalesce("ok", F.lit(0))
    parts = F.when(F.col("label") != "valid", F.array(F.struct(F.col("label").alias("status"), F.col("rows").alias("rows")))).otherwise(
        F.array(F.struct(F.lit("ok").alias("status"), ok.alias("rows")),
                F.struct(F.lit("redelivery").alias("status"), (F.col("rows") - ok).alias("rows"))))
    return files.join(firsts, "feed_file", "left").select("feed_file", F.inline(parts)).where("rows > 0")


def strata_table_upsert(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                        bits: int = 30, stop_after: int | None = None) -> DataFrame:
    """Merge each trigger's per-cell partial statistics into a stored cell table.

    Version ``v = batch_id`` of the table is the previous version merged with the
    batch (counts and sums add; mean and variance combine exactly through the
    count, mean and sum of squared deviations), so each cell keeps one row and a
    rerun of a batch rebuilds the same version.
    """
    replay = _feed(spark, data_dir)
    out = common.job_dir(spark, "strata_upsert")
    cells = _static_cells(spark, data_dir, bits)
    empty = spark.createDataFrame([], PARTIALS)

    def merge(df: DataFrame, batch_id: int) -> None:
        prev = spark.read.parquet(f"{out}/table/v={batch_id - 1}") if batch_id > 0 else empty
        merged(prev, cell_partials(df)).write.mode("overwrite").parquet(f"{out}/table/v={batch_id}")

    kept = kept_rows(replay.read_stream(), cells, fraction, seed, bits)
    records = []
    if stop_after is not None:
        records = replay.run(kept, merge, f"{out}/checkpoint", upto=replay.last_upto(stop_after))
    records += replay.run(kept, merge, f"{out}/checkpoint")
    last = records[-1]["batchId"] if records else None
    if last is None:
        return empty.select("geohash", "rows", "n_h", "sum", "sum_sq", "mean", F.col("m2").alias("var"))
    table = spark.read.parquet(f"{out}/table/v={last}")
    return table.select(
        "geohash", "rows", "n_h", "sum", "sum_sq", "mean",
        F.when(F.col("n_h") >= 2, F.col("m2") / (F.col("n_h") - 1)).alias("var"),
    )


# ---------------------------------------------------------------- zones


def _complete_by_name(replay: Replay, agg: DataFrame, out: str, schema: str, groups: int) -> DataFrame:
    records = replay.run(agg, _versions(f"{out}/result"), f"{out}/checkpoint", "complete", groups=groups)
    if not records:
        return replay.spark.createDataFrame([], schema)
    last = records[-1]["batchId"]
    return replay.spark.read.parquet(f"{out}/result").where(F.col("batch_id") == last).drop("batch_id")


def stream_zone_counts(spark: SparkSession, data_dir: str, bits: int = 30) -> DataFrame:
    """Live trip counts per neighborhood name from a stream-static spatial join."""
    replay = _feed(spark, data_dir)
    out = common.job_dir(spark, "stream_zone_counts")
    index = _static_index(spark, data_dir, bits)
    pts = with_geohash(feed_points(replay.read_stream()), bits=check_bits(bits), staged=False)
    agg = spatial_join(pts, index).groupBy("neighborhood").agg(F.count(F.lit(1)).alias("trips"))
    return _complete_by_name(replay, agg, out, "neighborhood string, trips bigint", index.count())


def stream_sampled_zone_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7,
                                 bits: int = 30) -> DataFrame:
    """Per-neighborhood trip and mean-distance estimates from the sampled stream."""
    f = check_fraction(fraction)
    replay = _feed(spark, data_dir)
    out = common.job_dir(spark, "stream_zone_estimate")
    index = _static_index(spark, data_dir, bits)
    kept = kept_rows(replay.read_stream(), _static_cells(spark, data_dir, bits), f, seed, bits)
    v = F.col("Trip_distance")
    agg = spatial_join(kept, index).groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("sampled"), F.count(v).alias("n"), F.avg(v).alias("est_mean"))
    res = _complete_by_name(replay, agg, out, "neighborhood string, sampled bigint, n bigint, est_mean double", index.count())
    return res.select("neighborhood", "sampled", (F.col("sampled") / F.lit(f)).alias("est_trips"), "n", "est_mean")
