"""Estimates over a folder that still receives trip CSV files.

The query looks for new files at a fixed interval. Each trigger writes three things under
its own number, so that a trigger that runs again after a failure or restart replaces them:
the counts of good and bad lines, the bad lines with their reasons, and the per-cell
statistics of all files so far (those of the trigger before, merged with the new ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geostrata.operators import stats as st
from geostrata.operators.partials import PARTIALS, cell_partials, merged
from geostrata.sources.csv_lines import parse_text
from geostrata.sources.files import stream_trip_lines
from geostrata.sources.trips import trip_points
from geostrata.streaming.jobs import kept_rows

_LINES = "file_name string, good bigint, bad bigint"


def start(spark: SparkSession, folder: str, cells: DataFrame, out: str, interval: str = "1 second", fraction: float = 0.2,
          seed: int = 7, bits: int = 30, files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the query over ``folder``, or goes on where an earlier one with the same ``out`` stopped.

    ``cells`` lists the covered cells once each. The caller stops the query.
    """

    def land(lines: DataFrame, batch: int) -> None:
        parsed = parse_text(lines, "file_name", "text").persist()
        good = F.col("reason").isNull()
        parsed.groupBy("file_name").agg(F.count(F.when(good, 1)).alias("good"), F.count(F.when(~good, 1)).alias("bad")).write.mode(
            "overwrite").parquet(f"{out}/lines/batch={batch}")
        parsed.where(~good).select("file_name", "text", "reason").write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch}")
        kept = kept_rows(trip_points(parsed.where(good)), cells, fraction, seed, bits)
        before = spark.read.parquet(f"{out}/cells/batch={batch - 1}") if batch else spark.createDataFrame([], PARTIALS)
        merged(before, cell_partials(kept)).write.mode("overwrite").parquet(f"{out}/cells/batch={batch}")
        parsed.unpersist()

    return (stream_trip_lines(spark, folder, files_per_trigger).writeStream.foreachBatch(land)
            .option("checkpointLocation", f"{out}/checkpoint").trigger(processingTime=interval).start())


def finish(query: StreamingQuery) -> None:
    """Lets the query take in every file that is there by now, and stops it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def estimates(spark: SparkSession, out: str, fraction: float = 0.2) -> DataFrame:
    """The latest estimates of a query that wrote to ``out``: ``files`` with data, ``good_lines``, ``bad_lines`` and the estimators."""
    if not spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(out).limit(1).count():
        lines, cells = spark.createDataFrame([], _LINES), spark.createDataFrame([], PARTIALS)
    else:
        lines, cells = spark.read.parquet(f"{out}/lines"), spark.read.parquet(f"{out}/cells")
        last = lines.agg(F.max("batch")).first()[0]  # cells are written after the lines of their batch
        cells = cells.where(F.col("batch") == F.least(F.lit(last), F.lit(cells.agg(F.max("batch")).first()[0])))
    var = F.when(F.col("n_h") > 1, F.col("m2") / (F.col("n_h") - 1))
    strata = cells.select("geohash", F.col("n_h").cast("double").alias("count"), "mean", var.alias("var"))
    terms = st.strata_terms(fraction, F.col("mean"), F.col("var"), F.col("count"))
    found = st.estimators(strata.withColumns(terms), fraction)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_lines")
    return lines.agg(F.countDistinct("file_name").alias("files"), count("good"), count("bad")).join(
        F.broadcast(found)).select("files", "good_lines", "bad_lines", "n", "tau_sample", "est_total", "est_mean", "var_total", "se_mean")
