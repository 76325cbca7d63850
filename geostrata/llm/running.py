"""Row numbers and running sums within groups of any size.

A window over a group moves all of its rows into one task. Here the rows are sorted over
the whole cluster, so a large group spans many partitions; each partition counts for
itself, and the end of every partition, one row each, tells the next one where to go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from geostrata.llm.columns import written

U = np.uint64


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    return np.power(U(base), exponents.astype(U))


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy().view(U)


def running(rows: DataFrame, group: list[str], order: list[str | Column], sums: list[str], base: int = 1) -> DataFrame:
    """``rows`` with ``pos``, counted from 0 in each group, and two columns for each of ``sums``.

    ``<name>_sum`` adds the group's values up to the row and with it, each times ``base`` to
    the power of its own ``pos``; ``<name>_before`` leaves the row itself out. All sums are
    modulo 2^64. With an odd ``base`` and hashes as values, equal sums mean equal sequences,
    as far as 64 bits can tell. Columns of ``group`` and ``sums`` are of type long without nulls.
    """
    found = [StructField("part", IntegerType()), StructField("at", LongType()), StructField("pos", LongType()),
             *(StructField(f"{s}_sum", LongType()) for s in sums)]
    counted = StructType([*rows.schema, *found])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, last, pos = TaskContext.get().partitionId(), 0, None, 0
        carried = np.zeros(len(sums), U)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = np.stack([_column(batch, g) for g in group])
            new = np.ones(n, bool)
            new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
            new[0] = last is None or (keys[:, 0] != last).any()
            i = np.arange(n)
            start = np.maximum.accumulate(np.where(new, i, -1))
            own = np.where(start < 0, pos + i, i - start)
            columns = []
            for k, s in enumerate(sums):
                total = np.concatenate([[U(0)], np.cumsum(_column(batch, s) * _powers(base, own), dtype=U)])
                columns.append(total[1:] - np.where(start < 0, np.negative(carried[k:k + 1]), total[np.maximum(start, 0)]))
            last, pos, carried = keys[:, -1], own[-1] + 1, np.array([c[-1] for c in columns], U)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(at + i), pa.array(own),
                 *(pa.array(c.view(np.int64)) for c in columns)], schema=to_arrow_schema(counted))
            at += n

    local = written(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order).mapInArrow(count, counted), "running")
    ends = local.groupBy("part").agg(F.max_by(F.struct(*group, "pos", *(f"{s}_sum" for s in sums)), "at").alias("end"))
    before, now = {}, None
    for part, end in sorted(tuple(r) for r in ends.collect()):  # a row for each partition
        values = np.array(end, np.int64).view(U)
        key, n, total = values[:len(group)], values[len(group)] + U(1), values[len(group) + 1:]
        if now:
            before[part] = now
            if (now[0] == key).all():
                n, total = now[1] + n, now[2] + total * _powers(base, np.array([now[1]]))
        now = key, n, total
    size = max(before, default=0) + 1
    keys, counts, totals = np.zeros((len(group), size), U), np.zeros(size, U), np.zeros((len(sums), size), U)
    for part, (key, n, total) in before.items():
        keys[:, part], counts[part], totals[:, part] = key, n, total
    shared = rows.sparkSession.sparkContext.broadcast((keys, counts, totals))
    kept = [f.name for f in rows.schema]
    out = StructType([*rows.schema, StructField("pos", LongType()),
                      *(StructField(f"{s}_{x}", LongType()) for s in sums for x in ("sum", "before"))])

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, totals = shared.value
        for batch in batches:
            part = np.minimum(batch.column("part").to_numpy(), len(counts) - 1)
            goes_on = np.logical_and.reduce([_column(batch, g) == k[part] for g, k in zip(group, keys)])
            more = np.where(goes_on, counts[part], U(0))
            pos = _column(batch, "pos") + more
            columns = []
            for s, total in zip(sums, totals):
                until = np.where(goes_on, total[part], U(0)) + _column(batch, f"{s}_sum") * _powers(base, more)
                columns += [until, until - _column(batch, s) * _powers(base, pos)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(c.view(np.int64)) for c in [pos, *columns])],
                                             schema=to_arrow_schema(out))

    return local.mapInArrow(shift, out)
