"""Geohash cells as native Spark column expressions.

A cell at ``bits`` precision is a pair of integers ``(ix, iy)``: ``ix`` counts
``ceil(bits/2)`` longitude bisections of [-180, 180] and ``iy`` counts
``floor(bits/2)`` latitude bisections of [-90, 90]. A coordinate lying exactly on
a split goes to the upper half, and 180 / 90 fall in the top cell. The base-32
string interleaves the bits (longitude first) and maps each group of five to a
character of the geohash alphabet.

Everything here builds JVM expressions, so it stays inside whole-stage codegen and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The digits ``conv`` uses for base 32.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

_LON_MIN, _LON_SPAN = -180.0, 360.0
_LAT_MIN, _LAT_SPAN = -90.0, 180.0


def check_bits(bits: int) -> int:
    """Validate a precision in bits: a positive multiple of 5 up to 60."""
    if not isinstance(bits, int) or bits <= 0 or bits % 5 != 0 or bits > 60:
        raise ValueError(f"precision must be a positive multiple of 5 up to 60 bits, got {bits!r}")
    return bits


def axis_bits(bits: int) -> tuple[int, int]:
    """Number of longitude and latitude bits of a ``bits``-bit geohash."""
    check_bits(bits)
    return (bits + 1) // 2, bits // 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _axis_index(v: Column, lo: float, span: float, nbits: int) -> Column:
    """Exact bisection index of ``v`` on [lo, lo+span] with ``nbits`` bits.

    ``floor`` of the scaled value can be one off when ``v`` sits within a rounding
    error of a split, so it is corrected against the split values themselves,
    which are exact doubles (dyadic fractions of the span).
    """
    n = 1 << nbits
    width = span / n
    k = F.floor((v - F.lit(lo)) / F.lit(width))
    k = (
        F.when(v < F.lit(lo) + k * F.lit(width), k - 1)
        .when(v >= F.lit(lo) + (k + 1) * F.lit(width), k + 1)
        .otherwise(k)
    )
    return F.least(F.greatest(k, F.lit(0)), F.lit(n - 1)).cast("long")


def cell_x(lon: Column | str, bits: int) -> Column:
    """Longitude cell index of ``lon`` at ``bits`` precision (null for null)."""
    nx, _ = axis_bits(bits)
    return _axis_index(_col(lon), _LON_MIN, _LON_SPAN, nx)


def cell_y(lat: Column | str, bits: int) -> Column:
    """Latitude cell index of ``lat`` at ``bits`` precision (null for null)."""
    _, ny = axis_bits(bits)
    return _axis_index(_col(lat), _LAT_MIN, _LAT_SPAN, ny)


def cell_width(bits: int) -> tuple[float, float]:
    """Cell width in degrees of longitude and latitude."""
    nx, ny = axis_bits(bits)
    return _LON_SPAN / (1 << nx), _LAT_SPAN / (1 << ny)


def cell_bounds(ix: Column | str, iy: Column | str, bits: int) -> dict[str, Column]:
    """Closed rectangle of cell ``(ix, iy)``: xmin, xmax, ymin, ymax columns."""
    w, h = cell_width(bits)
    ix, iy = _col(ix), _col(iy)
    return {
        "xmin": F.lit(_LON_MIN) + ix * F.lit(w),
        "xmax": F.lit(_LON_MIN) + (ix + 1) * F.lit(w),
        "ymin": F.lit(_LAT_MIN) + iy * F.lit(h),
        "ymax": F.lit(_LAT_MIN) + (iy + 1) * F.lit(h),
    }


def _spread(v: Column, nbits: int) -> Column:
    """Move bit b of ``v`` to bit 2b (Morton spreading).

    Written as one term per bit so ``v`` is referenced, never nested; pass a
    column reference (see :func:`with_geohash`) to keep the expression small.
    """
    out = None
    for b in range(nbits):
        term = F.shiftleft(F.shiftright(v, b).bitwiseAND(F.lit(1)), 2 * b)
        out = term if out is None else out.bitwiseOR(term)
    return out


def cell_code(ix: Column | str, iy: Column | str, bits: int) -> Column:
    """Interleaved ``bits``-bit integer of cell ``(ix, iy)``, longitude bit first."""
    nx, ny = axis_bits(bits)
    sx, sy = _spread(_col(ix).cast("long"), nx), _spread(_col(iy).cast("long"), ny)
    if nx == ny:
        return F.shiftleft(sx, 1).bitwiseOR(sy)
    return sx.bitwiseOR(F.shiftleft(sy, 1))


def code_to_geohash(code: Column, bits: int) -> Column:
    """Base-32 geohash string of an interleaved cell code.

    ``conv`` writes the code in base 32 with the digits ``0-9A-V``; padding to
    ``bits / 5`` characters and translating those digits to the geohash
    alphabet gives the string, in three small native expressions.
    """
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), bits // 5, "0")
    return F.when(code.isNotNull(), F.translate(digits, _BASE32_DIGITS, GEOHASH_ALPHABET))


def cell_geohash(ix: Column | str, iy: Column | str, bits: int) -> Column:
    """Geohash string of cell ``(ix, iy)``."""
    return code_to_geohash(cell_code(ix, iy, bits), bits)


def _spread_digits(v: Column) -> Column:
    """Bit b of ``v`` at bit 2b: the binary digits of ``v`` read as a number in base 4."""
    return F.conv(F.bin(v), 4, 10).cast("long")


def geohash(lon: Column | str, lat: Column | str, bits: int = 30) -> Column:
    """Geohash of the point ``(lon, lat)`` at ``bits`` precision, as one column.

    Null when either coordinate is null or out of range, so such rows fall out
    of every equi-join on the cell. The expression is short, so it is planned
    quickly; over many rows :func:`with_geohash` takes less time for each.
    """
    nx, ny = axis_bits(bits)
    lon, lat = _col(lon), _col(lat)
    ok = lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)
    sx, sy = _spread_digits(cell_x(lon, bits)), _spread_digits(cell_y(lat, bits))
    code = F.shiftleft(sx, 1).bitwiseOR(sy) if nx == ny else sx.bitwiseOR(F.shiftleft(sy, 1))
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), bits // 5, "0")
    return F.when(ok, F.translate(digits, _BASE32_DIGITS, GEOHASH_ALPHABET))


# Shift and mask of each step that spreads a value below 2**32 so bit b moves to
# bit 2b (binary magic numbers for Morton interleaving).
_SPREAD_STEPS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


def _spread_step(v: Column, shift: int, mask: int) -> Column:
    return v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))


def with_geohash(df: DataFrame, lon: str = "lon", lat: str = "lat", bits: int = 30,
                 out: str = "geohash", staged: bool = True) -> DataFrame:
    """Append the geohash of ``(lon, lat)`` as column ``out``.

    The same value as :func:`geohash`, computed in steps: the cell indexes, five
    shift-and-mask steps that spread both indexes (each step its own projection,
    since it reads its input twice), the interleaved code, then the string. Every
    step is a small native expression, so the generated code of a scan, the
    geohash and a join probe stays within one compiled method. Works on batch
    and streaming DataFrames.

    A stream plans its query anew for each trigger. Where triggers have few rows,
    that takes longer than the rows do: without ``staged`` the column is the one
    short expression of :func:`geohash`.
    """
    check_bits(bits)
    if not staged:
        return df.withColumn(out, geohash(lon, lat, bits))
    nx, ny = axis_bits(bits)
    x, y = F.col(lon), F.col(lat)
    ok = x.between(-180.0, 180.0) & y.between(-90.0, 90.0)
    sx, sy, code = f"__{out}_sx", f"__{out}_sy", f"__{out}_code"
    staged = df.withColumns({sx: F.when(ok, cell_x(x, bits)), sy: F.when(ok, cell_y(y, bits))})
    for shift, mask in _SPREAD_STEPS:
        staged = staged.withColumns({sx: _spread_step(F.col(sx), shift, mask),
                                     sy: _spread_step(F.col(sy), shift, mask)})
    if nx == ny:
        interleaved = F.shiftleft(F.col(sx), 1).bitwiseOR(F.col(sy))
    else:
        interleaved = F.col(sx).bitwiseOR(F.shiftleft(F.col(sy), 1))
    staged = staged.withColumn(code, interleaved).withColumn(out, code_to_geohash(F.col(code), bits))
    return staged.drop(sx, sy, code)
