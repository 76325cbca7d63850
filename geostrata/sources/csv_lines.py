"""Trip CSV text, one row per line, parsed by position into the trip schema.

Files come as rows ``(file_name, line_no, line)``. Line 0 of each file is a
header and is skipped whatever its names, since columns are matched by position.
A trailing carriage return is dropped and empty lines are ignored. Fields split
at commas outside double quotes and enclosing quotes are removed
(``"1,250.00"`` becomes ``1,250.00``). A line is bad when it does not have the 22
fields or its id, pickup longitude, pickup latitude or distance is empty or not a
number; bad lines go to a quarantine with a reason. In good lines, numeric fields
that do not parse become null and text fields are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostrata.sources.trips import TRIP_COLUMNS, TRIP_FIELDS

# A comma and the field after it; quoted parts may hold commas, and a quote that is
# never closed runs to the end of the line.
_FIELD = ',((?:[^",]|"[^"]*(?:"|$))*+)'
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_REQUIRED = [("id", "bad_id"), ("Pickup_longitude", "bad_longitude"),
             ("Pickup_latitude", "bad_latitude"), ("Trip_distance", "bad_distance")]


def clean_line(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, enclosing quotes removed."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1)), lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"))


def _typed(field: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return field
    return F.when(field.rlike(_NUMBER), field.try_cast(dtype))


def parse_text(data: DataFrame, *keep: str) -> DataFrame:
    """Typed columns and a reason (null when good) of each data line in ``text``, beside the columns ``keep``."""
    data = data.where(F.col("text") != "").select(*keep, split_fields(F.col("text")).alias("f"))
    typed = [
        _typed(F.get("f", F.lit(i)), dtype).alias(name) for i, (name, dtype) in enumerate(TRIP_FIELDS)
    ]
    parsed = data.select(*keep, F.size("f").alias("n_fields"), *typed)
    reason = F.when(F.col("n_fields") != len(TRIP_FIELDS), "field_count")
    for name, why in _REQUIRED:
        reason = reason.when(F.col(name).isNull(), why)
    return parsed.withColumn("reason", reason)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, typed columns and a reason (null when good)."""
    data = lines.where(F.col("line_no") > 0).select("file_name", "line_no", clean_line(F.col("line")).alias("text"))
    return parse_text(data, "file_name", "line_no")


def good_trips(lines: DataFrame) -> DataFrame:
    """Typed trips of good lines: ``file_name, line_no`` and the 22 columns."""
    return parse_lines(lines).where(F.col("reason").isNull()).select("file_name", "line_no", *TRIP_COLUMNS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: ``file_name, line_no, reason`` of bad lines."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def header_audit(lines: DataFrame) -> DataFrame:
    """Per file: header, whether it equals the schema names, data lines, CRLF use."""
    expected = ",".join(TRIP_COLUMNS)
    text = clean_line(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 0, text)).alias("header"),
        F.count(F.when((F.col("line_no") > 0) & (text != ""), 1)).alias("data_lines"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("crlf"),
    )
    return per_file.select(
        "file_name",
        "header",
        F.coalesce(F.col("header") == F.lit(expected), F.lit(False)).alias("matches_schema"),
        "data_lines",
        (F.col("crlf") == 1).alias("crlf"),
    )
