"""Join point rows to a small per-cell table on the point's geohash cell.

Every point-to-cell lookup (zone cover, covered cells, cell rates, zone lists)
goes through :func:`join_on_cell`. The small side is broadcast after a size
check, so the point side is never shuffled while the broadcast fits.

The point-side key is ``coalesce(geohash, '')``. No cell is named by the empty
string, so a point without a cell matches nothing, exactly as a null key would.
Because that key can never be null, the optimizer infers no ``isnotnull`` filter
on the point side. Such a filter would be pushed below the staged geohash
projections and copy the whole geohash expression into it, so the generated
code grows past the compiler's method limit and Spark falls back to slow
interpreted evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostrata.operators.broadcast import broadcast_if_small

_SEMI_ANTI = {"semi", "leftsemi", "left_semi", "anti", "leftanti", "left_anti"}


def join_on_cell(points: DataFrame, cells: DataFrame, how: str = "inner", key: str = "geohash") -> DataFrame:
    """``points`` joined to ``cells`` where the point's ``key`` equals the cell's.

    Output columns match ``points.join(cells, key, how)``: the key first, then
    the other point columns, then the other cell columns (semi and anti joins
    return the point columns). Inner and left joins are supported besides semi
    and anti joins.
    """
    right = broadcast_if_small(cells)
    on = F.coalesce(points[key], F.lit("")) == right[key]
    joined = points.join(right, on, how)
    if how.lower() in _SEMI_ANTI:
        return joined
    if how.lower() not in {"inner", "left", "leftouter", "left_outer"}:
        raise ValueError(f"unsupported join type for a cell lookup: {how!r}")
    return joined.select(
        points[key],
        *[points[c] for c in points.columns if c != key],
        *[right[c] for c in cells.columns if c != key],
    )
