"""Replaying a table as a stream of slices that arrive one after another.

The table is cut into slices (``feed_file`` for the trip feed, ``floor(id / R)`` for an
id-range replay of the trip table), each written as one or more files by one job over the
whole table. While a trigger runs, the stream does not look for new files, so at its end the
next slice is moved into the folder that the stream reads. Each trigger thus gets exactly one
whole slice, in order, however many files it has and whatever times a store gives them, and
a run can end after any slice and go on later from the same checkpoint.

A slice leaves that folder once its trigger is committed, so that looking for new files takes
as long at the last trigger as at the first one. Each trigger also runs a task and writes a
file for every partition of the query's state, so the state has only as many partitions as
its size calls for. Slices that one task reads anyway reach such a state without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geostrata.plans.stored import input_key
from geostrata.session import scratch_dir
from geostrata.sources.trips import id_slice

FEED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("Trip_distance", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("feed_file", T.IntegerType()),
])

#: Groups that one partition of a query's state is meant to hold.
GROUPS_PER_PARTITION = 250_000
#: Rows of a slice that one task is meant to read.
ROWS_PER_TASK = 100_000
_PARTITIONS = "spark.sql.shuffle.partitions"
_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
#: On a local disk, Spark's usual way starts other programs for each of a trigger's checkpoint files.
_LOCAL_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_STARTING = Lock()  # queries may be started from several threads of one session


@contextmanager
def _settings(spark: SparkSession, own: dict[str, str]) -> Iterator[None]:
    """Gives the session other settings for a while."""
    usual = {k: spark.conf.get(k, None) for k in own}
    try:
        for k, v in own.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in usual.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


class Replay:
    """The rows of ``df`` as a stream for one query, a trigger for each value of ``slice_col``, ascending."""

    def __init__(self, spark: SparkSession, df: DataFrame, slice_col: str, rows_per_file: int = 1_000_000):
        self.spark, self.df, self.slice_col, self.schema = spark, df, slice_col, df.schema
        self.rows_per_file = rows_per_file
        self.arrived = 0  # slices that the stream has been shown
        self.settled = 0  # those of them that it no longer needs

    @cached_property
    def key(self) -> str:
        """Names the rows and their slices: replays of the same input have the same key."""
        return input_key(self.slice_col, self.schema.json(), self.df.semanticHash(), inputs=self.df)

    @cached_property
    def _counts(self) -> list[tuple]:
        return [tuple(r) for r in self.df.groupBy(self.slice_col).count().orderBy(self.slice_col).collect()]

    @property
    def slices(self) -> list:
        """The slices' values in order of arrival."""
        return [value for value, _ in self._counts]

    def last_upto(self, value: int) -> int:
        """The position of the last slice that is not above ``value``."""
        return max(i for i, v in enumerate(self.slices) if v is not None and v <= value)

    def first_reaching(self, rows: int) -> int:
        """The position of the slice with which ``rows`` rows have arrived, else of the last one."""
        seen = 0
        for i, (_, n) in enumerate(self._counts):
            seen += n
            if seen >= rows:
                return i
        return len(self._counts) - 1

    @property
    def _largest(self) -> int:
        """Rows of the largest slice."""
        return max((n for _, n in self._counts), default=0)

    @cached_property
    def _folder(self) -> str:
        """Writes all slices where the stream does not look yet."""
        folder = scratch_dir(self.spark, "replay")
        total = sum(n for _, n in self._counts)
        files = -(-self._largest // self.rows_per_file)
        tasks = max(self.spark.sparkContext.defaultParallelism, -(-total // self.rows_per_file))
        part = F.pmod(F.xxhash64(*self.df.columns), F.lit(max(files, 1)))
        (self.df.withColumn("slice", F.coalesce(F.col(self.slice_col).cast("string"), F.lit("none")))
         .repartition(tasks, "slice", part).write.partitionBy("slice").parquet(f"{folder}/waiting"))
        return folder

    @cached_property
    def _paths(self) -> tuple:
        """The class of paths and the settings of stores, looked up once as each look-up searches all libraries."""
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path, self.spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str) -> tuple:
        """``path`` for the store that holds it, and that store."""
        of, stores = self._paths
        found = of(path)
        return found, found.getFileSystem(stores)

    def _move(self, source: str, target: str) -> None:
        (old, store), (new, _) = self._at(f"{self._folder}/{source}"), self._at(f"{self._folder}/{target}")
        if not store.exists(new.getParent()):
            store.mkdirs(new.getParent())
        if not store.rename(old, new):
            raise RuntimeError(f"could not move {old} to {new}")

    def _deliver(self) -> None:
        """Moves the next slice to where the stream looks for files."""
        value = self.slices[self.arrived]
        self._move(f"waiting/slice={'none' if value is None else value}", f"arriving/{self.arrived:09d}")
        self.arrived += 1

    def _settle(self, upto: int) -> None:
        """Moves the slices before position ``upto``, whose triggers are committed, out of the stream's sight."""
        while self.settled < upto:
            self._move(f"arriving/{self.settled:09d}", f"arrived/{self.settled:09d}")
            self.settled += 1

    def _state_partitions(self, groups: int | None) -> int:
        """Partitions for a state of ``groups`` groups (by default one for each row), at most as many as the session has."""
        most = sum(n for _, n in self._counts) if groups is None else groups
        return max(1, min(int(self.spark.conf.get(_PARTITIONS)), -(-most // GROUPS_PER_PARTITION)))

    def read_stream(self) -> DataFrame:
        """The rows as a streaming DataFrame, to be run by :meth:`run`."""
        rows = self.spark.readStream.schema(self.schema).parquet(f"{self._folder}/arriving/*")
        return rows.coalesce(1) if self._largest <= ROWS_PER_TASK else rows

    def _checkpoint_settings(self, checkpoint: str) -> dict[str, str]:
        """How to write checkpoint files, unless the session says so."""
        local = self._at(checkpoint)[1].getScheme() == "file"
        return {_CHECKPOINT_FILES: _LOCAL_FILES} if local and self.spark.conf.get(_CHECKPOINT_FILES, None) is None else {}

    def run(self, rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
            upto: int | None = None, groups: int | None = None) -> list[dict]:
        """Writes what query ``rows`` gives for each slice, and returns a progress record for each trigger.

        The run ends after the slice at position ``upto``, or after the last one. Another run with
        the same checkpoint goes on from there. A failure of the query is raised. ``groups`` tells
        about how many groups the query's state can hold, if that does not grow with the rows.
        """
        end = len(self.slices) if upto is None else upto + 1
        if self.arrived >= end:
            return []
        seen: dict[int, dict] = {}
        started: list[StreamingQuery] = []
        begun = Event()

        def step(batch: DataFrame, number: int) -> None:
            begun.set()
            write(batch, number)
            if started and started[0].lastProgress:  # Spark keeps only the latest hundred
                _note(seen, started[0].lastProgress)
            self._settle(number)
            if self.arrived < end:
                self._deliver()

        self._deliver()
        writer = rows.writeStream.outputMode(mode).foreachBatch(step).option("checkpointLocation", checkpoint)
        with _STARTING, _settings(self.spark, self._checkpoint_settings(checkpoint)):
            with _settings(self.spark, {_PARTITIONS: str(self._state_partitions(groups))}):
                query = writer.start()  # keeps these settings
            started.append(query)
            while query.isActive and not begun.wait(0.02):
                pass  # the list of files that were read takes its settings from the session, and only now
        try:
            query.processAllAvailable()
            for progress in query.recentProgress:
                _note(seen, progress)
        finally:
            query.stop()
        self._settle(self.arrived)
        return [seen[k] for k in sorted(seen)]


def _note(seen: dict[int, dict], progress) -> None:
    record = json.loads(progress.json)
    if "addBatch" in (record.get("durationMs") or {}):  # an idle trigger carries the number of a batch that never ran
        seen[record["batchId"]] = record


def feed_replay(spark: SparkSession, feed: DataFrame, rows_per_file: int = 1_000_000) -> Replay:
    """The trip feed replayed one ``feed_file`` per trigger."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields]
    return Replay(spark, feed.select(*cols), "feed_file", rows_per_file)


def id_slice_replay(spark: SparkSession, trips: DataFrame, rows_per_slice: int) -> Replay:
    """Trips with an id, as ``(id, lon, lat, Trip_distance, batch_no)`` slices of
    ``floor(id / R)``, one slice per trigger."""
    sliced = trips.where(F.col("id").isNotNull()).select(
        "id",
        F.col("Pickup_longitude").alias("lon"),
        F.col("Pickup_latitude").alias("lat"),
        "Trip_distance",
        id_slice(rows_per_slice).alias("batch_no"),
    )
    return Replay(spark, sliced, "batch_no")
