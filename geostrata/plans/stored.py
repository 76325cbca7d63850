"""Derived tables stored once per input and reused.

A derived table (for example the zone cover at a precision) is written under the
scratch root in a folder keyed by its parameters and its input files (their paths,
sizes and times of change, so a replaced file is a new input). A small marker
written after the data names the finished folder, so an interrupted write is
never read and a later job over the same input reads the stored table instead of
deriving it again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from geostrata.session import scratch_root


def input_key(*parts: object, inputs: DataFrame | None = None) -> str:
    h = hashlib.sha1()
    for p in parts:
        h.update(repr(p).encode())
    if inputs is not None:
        files = inputs.inputFiles()
        if files:
            found = inputs.sparkSession.read.format("binaryFile").load(files)
            for row in found.select("path", "length", "modificationTime").orderBy("path").toLocalIterator():
                h.update(repr(tuple(row)).encode())
    return h.hexdigest()[:16]


def read_marker(spark: SparkSession, marker: str) -> dict | None:
    try:
        row = spark.read.text(marker).first()
    except AnalysisException:
        return None
    return json.loads(row[0]) if row else None


def write_marker(spark: SparkSession, marker: str, content: dict) -> None:
    """Names finished data; of two jobs that did the same work at once, the first one's stays."""
    spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1).write.mode("ignore").text(marker)


def stored_table(spark: SparkSession, kind: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``kind/key``, built and written by ``build`` on first use."""
    base = f"{scratch_root(spark)}/geostrata/{kind}"
    marker = f"{base}/{key}.done"
    found = read_marker(spark, marker)
    if found is None:
        path = f"{base}/{key}-{uuid.uuid4().hex[:8]}"
        build().write.parquet(path)
        write_marker(spark, marker, {"path": path})
        found = {"path": path}
    return spark.read.parquet(found["path"])
