"""Shards that follow a Hilbert curve through several columns at once.

Rows that are close on the curve are close in every dimension, so each shard covers a
small range of all of them and readers can skip files by any of the columns. All steps
are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from geostrata.llm.columns import written

BITS = 5


def _steps(dims: int) -> list[int]:
    """The curve as an automaton: for state and quadrant, the place on the curve plus 2^dims times the next state.

    A state is the corner where the curve enters a cube and the axis it leaves along,
    ``corner * dims + axis``. A quadrant has one bit for each dimension.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def left(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & mask

    steps = []
    for state in range(size * dims):
        corner, axis = divmod(state, dims)
        for quadrant in range(size):
            gray = left(quadrant ^ corner, -(axis + 1))
            place = 0
            for shift in range(dims):
                place ^= gray >> shift
            entry = 0 if place == 0 else (lambda even: even ^ (even >> 1))(2 * ((place - 1) // 2))
            odd = place if place % 2 else place - 1  # the axis along which the curve leaves this quadrant
            turn = 0 if place == 0 else ((odd ^ (odd + 1)).bit_length() - 1) % dims
            following = (corner ^ left(entry, axis + 1)) * dims + (axis + turn + 1) % dims
            steps.append(place + size * following)
    return steps


def hilbert_index(cells: list[Column], bits: int = BITS) -> Column:
    """The place on the curve of integer coordinates from 0 to 2^bits - 1."""
    dims = len(cells)
    steps = F.array(*map(F.lit, _steps(dims)))

    def level(a: Column, bit: Column) -> Column:
        quadrant = F.lit(0)
        for i, cell in enumerate(cells):
            quadrant = quadrant + F.call_function("shiftleft", F.call_function("shiftright", cell, bit).bitwiseAND(F.lit(1)), F.lit(i))
        step = F.element_at(steps, a["state"] * (1 << dims) + quadrant + 1)
        return F.struct((a["at"] * (1 << dims) + step % (1 << dims)).alias("at"),
                        F.floor(step / (1 << dims)).cast("int").alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).alias("state"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), start, level, lambda a: a["at"])


def quantised(df: DataFrame, columns: list[str], bits: int = BITS) -> list[Column]:
    """Cells 0 to 2^bits - 1: numbers by their quantiles over all rows, other values by hash, null as 0."""
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, NumericType)]
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in numeric)).first() if numeric else None

    def cell(c: str) -> Column:
        value = F.col(c)
        if c not in numeric:
            place = F.pmod(F.xxhash64(value), F.lit(1 << bits))
        elif cuts[c]:
            place = F.size(F.filter(F.array(*map(F.lit, cuts[c])), lambda cut: cut < value))
        else:
            place = F.lit(0)
        return F.when(value.isNull(), 0).otherwise(place).cast("int")

    return [cell(c) for c in columns]


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with ``curve`` (place on the curve), ``shard`` and ``slot`` (gapless from 0 in each shard).

    The sorted rows are cut into ``shards`` runs whose counts differ by one at most; with
    fewer rows than shards some stay empty. ``ties`` orders rows of one cell, which may
    hold any share of all rows and still spreads over many tasks and shards. Nulls are
    allowed everywhere; equal rows get slots beside each other. ``df`` should hold only
    columns that are needed, as it is sorted and written once. Columns with one of the
    new names are replaced.
    """
    if not 1 <= len(dimensions) <= 4:
        raise ValueError("a curve through one to four dimensions is supported")
    placed = df.drop("shard", "slot").withColumn("curve", hilbert_index(quantised(df, dimensions, bits), bits))
    order = ["curve", *ties]
    row = F.monotonically_increasing_id()  # the partition's number, then 33 bits for the row in it
    ordered = written(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", row), "hilbert-order")
    part = F.shiftright("__row", 33)
    counts = ordered.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    upto = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = counts.select("__part", F.coalesce(F.sum("__n").over(upto), F.lit(0)).alias("__base"),
                          F.sum("__n").over(whole).alias("__all"))  # one row for each sorted partition
    rank = F.col("__base") + F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.withColumn("__part", part).join(F.broadcast(bases), "__part")
            .withColumn("__rank", rank)
            .withColumn("shard", F.expr(f"cast(__rank * {shards} div __all as int)"))
            .withColumn("slot", F.expr(f"__rank - (shard * __all + {shards - 1}) div {shards}"))
            .drop("__row", "__part", "__base", "__all", "__rank"))


def write_shards(df: DataFrame, sharded: DataFrame, key: str, path: str) -> None:
    """Writes ``df`` with one folder per shard, rows in the curve's order; ``key`` is unique in both."""
    (df.join(sharded.select(key, "shard", "slot"), key).repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
