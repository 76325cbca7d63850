"""Adding columns computed over Arrow batches of a text column.

The operators that need more than Spark's own functions see their text in
slices of a few megabytes, so memory depends on the slice and never on the
table. A text longer than that is a slice of its own: it is read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geostrata.session import scratch_dir

SLICE_BYTES = 2 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` (large strings) with at most ``limit`` bytes or one row each."""
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def with_columns(df: DataFrame, text: str, schema: str,
                 compute: Callable[[], Callable[[pa.Array, pa.RecordBatch], list]],
                 keep_text: bool = True) -> DataFrame:
    """``df`` with the columns of ``schema``, which replace columns of the same names.

    ``compute`` runs once in each task. The function it returns gets a slice of
    column ``text`` (large strings, nulls kept) beside the slice's whole rows, and
    gives one list or array per new column. Without ``keep_text`` the text itself is
    left out of the result, which spares its way back.
    """
    added = StructType.fromDDL(schema)
    gone = {f.name.lower() for f in added} | (set() if keep_text else {text.lower()})
    kept = [f for f in df.schema if f.name.lower() not in gone]
    out = StructType([*kept, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(out)
        each = compute()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.large_string())
            for a, b in slices(texts):
                rows = batch.slice(a, b - a)
                new = [v.cast(t.type) if isinstance(v, pa.Array) else pa.array(v, type=t.type)
                       for v, t in zip(each(texts.slice(a, b - a), rows), list(arrow)[len(kept):])]
                old = [c.cast(t.type) for c, t in zip(rows.columns, list(arrow)[:len(kept)])]
                yield pa.RecordBatch.from_arrays(old + new, schema=arrow)

    # the text goes along a second time, last, as a new column may replace it
    return df.select(*(df[f"`{f.name}`"] for f in kept), df[f"`{text}`"].cast("string").alias("__text")).mapInArrow(run, out)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from files."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(*columns)
