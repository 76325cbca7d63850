"""Distributed running sums over an ordered key.

A window ordered over the whole table with no partition key moves every row to
one task. Here the key range is cut into blocks: each block's totals are summed
(one small row per block), the prefix over blocks is computed on that small
table, and each block then runs its own window and adds its offset. The row
tables stay partitioned by block throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostrata.operators.broadcast import broadcast_if_small


def running_sums(df: DataFrame, order: str, cols: list[str], block: int = 4096,
                 suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>`` = sum of ``col`` over rows with ``order`` <= this row's.

    ``order`` must be an integral column with one row per value (e.g. per-slice
    aggregates).
    """
    blk = F.floor(F.col(order) / F.lit(block))
    keyed = df.withColumn("__blk", blk)
    totals = keyed.groupBy("__blk").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    w_blocks = Window.orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__blk", *[F.coalesce(F.sum(f"__t_{c}").over(w_blocks), F.lit(0)).alias(f"__o_{c}") for c in cols]
    )
    w_rows = Window.partitionBy("__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    joined = keyed.join(broadcast_if_small(offsets), "__blk")
    return joined.select(
        *df.columns,
        *[(F.sum(c).over(w_rows) + F.col(f"__o_{c}")).alias(f"{c}{suffix}") for c in cols],
    )
