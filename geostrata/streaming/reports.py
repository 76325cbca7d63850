"""Reports over the sampled trip feed that depend on when deliveries arrive."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostrata.functions.coin import hash_coin
from geostrata.functions.geohash import check_bits, with_geohash
from geostrata.operators import stats as st
from geostrata.operators.cell_join import join_on_cell
from geostrata.operators.join import spatial_join
from geostrata.operators.sampling import check_fraction
from geostrata.plans import common
from geostrata.sources.trips import feed_points, point_ok
from geostrata.streaming import jobs
from geostrata.streaming.replay import Replay


def stream_busiest_zones(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7, bits: int = 30,
                         top: int = 10) -> DataFrame:
    """The busiest neighborhoods of the sampled feed in every quarter hour, ties by name.

    Windows are kept in the stream's state until the watermark has passed them.
    """
    replay = jobs._feed(spark, data_dir)
    stream = replay.read_stream().withWatermark("arrived_at", "10 minutes")
    kept = jobs.kept_rows(stream, jobs._static_cells(spark, data_dir, bits), fraction, seed, bits, "arrived_at")
    index = jobs._static_index(spark, data_dir, bits)
    counts = spatial_join(kept, index).groupBy(F.window("arrived_at", "15 minutes"), "neighborhood").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg("Trip_distance").alias("est_mean"))
    final = jobs.latest_rows(replay, counts, ["window", "neighborhood"], common.job_dir(spark, "busiest_zones"), index.count())
    order = Window.partitionBy("window").orderBy(F.desc("sampled"), "neighborhood")  # a row per name
    ranked = final.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("window.start").alias("window_start"), "rank", "neighborhood", "sampled",
                         (F.col("sampled") / F.lit(float(fraction))).alias("est_trips"), "est_mean")


def first_deliveries(replay: Replay, valid: DataFrame, out: str) -> DataFrame:
    """Of each id's rows in ``valid``, a stream of ``replay`` (``id, lon, lat, Trip_distance, arrived_at``), the earliest one.

    Ids are kept in windows of twenty minutes that begin every ten, and forgotten with them.
    Two deliveries up to ten minutes apart share a window, where only the earlier one is
    first; a row counts if it is first in both of its windows. A repeat that comes later may
    count again.
    """
    windows = valid.withWatermark("arrived_at", "10 minutes").groupBy("id", F.window("arrived_at", "20 minutes", "10 minutes")).agg(
        F.min(F.struct("arrived_at", "lon", "lat", "Trip_distance")).alias("first"))
    found = jobs.latest_rows(replay, windows, ["id", "window"], out)
    return found.groupBy("id", "first").agg(F.count(F.lit(1)).alias("n")).where("n = 2").select("id", "first.*")


def stream_dedup_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7, bits: int = 30) -> DataFrame:
    """Estimates from every delivery of the sampled feed, and from the first valid one of each id.

    The coin depends on the id alone, so only ids that are drawn enter the state. Both streams
    run at the same time, as small triggers leave most cores idle.
    """
    f = check_fraction(fraction)
    cells = jobs._static_cells(spark, data_dir, bits)  # stored before two streams ask for them
    with ThreadPoolExecutor(1) as beside:
        run = beside.submit(inheritable_thread_target(spark)(jobs.strata_run), spark, data_dir, None, f, seed, bits)
        replay = jobs._feed(spark, data_dir)
        drawn = feed_points(replay.read_stream(), "arrived_at").where(hash_coin(F.col("id"), seed) < F.lit(f))
        first = first_deliveries(replay, drawn, common.job_dir(spark, "first_deliveries"))
        whole = run.result().final_state()
    kept = join_on_cell(with_geohash(first, bits=check_bits(bits)), cells, "left_semi")
    found = None
    for name, state in (("all", whole), ("first", jobs._cell_aggregate(kept))):
        rows = state.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
        one = st.estimators(jobs._strata_from_state(state, f), f).join(F.broadcast(rows)).select(
            F.lit(name).alias("deliveries"), "rows", "n", "tau_sample", "est_total", "est_mean", "var_total", "se_mean")
        found = one if found is None else found.unionByName(one)
    return found


def stream_late_arrivals(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7, bits: int = 30) -> DataFrame:
    """Per arrival file, rows whose id is lower than one of an earlier file, and the running mean without and with them.

    Each trigger writes one row with the highest id and the sums so far, from which the next one goes on.
    """
    out, f = common.job_dir(spark, "late_arrivals"), check_fraction(fraction)
    cells = jobs._static_cells(spark, data_dir, bits).withColumn("covered", F.lit(True))
    start = spark.createDataFrame([(None, 0, 0.0)], "top long, n_so_far long, sum_so_far double")

    def note(rows: DataFrame, batch: int) -> None:
        before = spark.read.parquet(f"{out}/files/batch={batch - 1}").select(start.columns) if batch else start
        placed = join_on_cell(with_geohash(rows, bits=check_bits(bits)), cells, "left").join(F.broadcast(before))
        kept = (point_ok(F.col("id"), F.col("lon"), F.col("lat")) & F.coalesce("covered", F.lit(False))
                & (hash_coin(F.col("id"), seed) < F.lit(f)))
        late, v = F.coalesce(F.col("id") < F.col("top"), F.lit(False)), F.col("Trip_distance")
        count = lambda c: F.count(F.when(c, 1))
        total = lambda c: F.coalesce(F.sum(F.when(c, v)), F.lit(0.0))
        found = placed.groupBy("feed_file", *start.columns).agg(
            F.count(F.lit(1)).alias("rows"), count(late).alias("late_rows"), count(late & kept).alias("late_kept"),
            count(kept & v.isNotNull()).alias("n"), total(kept).alias("sum"),
            count(kept & late & v.isNotNull()).alias("late_n"), total(kept & late).alias("late_sum"), F.max("id").alias("own_top"))
        n, s = F.col("n_so_far") + F.col("n"), F.col("sum_so_far") + F.col("sum")
        mean = lambda total, count: F.when(count > 0, total / count)
        found.select("feed_file", "rows", "late_rows", "late_kept",
                     mean(s - F.col("late_sum"), n - F.col("late_n")).alias("mean_without_late"), mean(s, n).alias("mean_with_late"),
                     F.greatest("top", "own_top").alias("top"), n.alias("n_so_far"), s.alias("sum_so_far")
                     ).write.mode("overwrite").parquet(f"{out}/files/batch={batch}")

    columns = "feed_file int, rows long, late_rows long, late_kept long, mean_without_late double, mean_with_late double"
    replay = jobs._feed(spark, data_dir)
    records = replay.run(replay.read_stream(), note, f"{out}/checkpoint")
    return spark.read.schema(columns).parquet(f"{out}/files/batch=*") if records else spark.createDataFrame([], columns)
