"""Spreadsheet workbooks as cells, header promotion and balance-sheet records.

Input is one row per non-empty cell ``(file_name, sheet_row, sheet_col, value,
is_text)``. The header row of each file is found with two aggregates (cell
counts per row, then the lowest qualifying row per file) and joined back;
nothing is pivoted through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def header_name(value: Column) -> Column:
    """Trimmed, lower-cased, spaces and newlines as ``_``, dots removed."""
    return F.regexp_replace(F.regexp_replace(F.lower(strip_ws(value)), r"\s+", "_"), r"\.", "")


def header_rows(cells: DataFrame) -> DataFrame:
    """Per file, the lowest row with at least 2 cells of which more than half are non-blank text; else 0."""
    per_row = cells.groupBy("file_name", "sheet_row").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("is_text") & (strip_ws(F.col("value")) != ""), 1).otherwise(0)).alias("t"))
    qualifying = per_row.where((F.col("n") >= 2) & (F.col("t") * 2 > F.col("n")))
    files = cells.select("file_name").distinct()
    first = qualifying.groupBy("file_name").agg(F.min("sheet_row").alias("header_row"))
    return files.join(first, "file_name", "left").select(
        "file_name", F.coalesce("header_row", F.lit(0)).cast("int").alias("header_row"))


def promote_header(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Named fields below each file's header row, and the header row per file (side output)."""
    cells = cells.dropDuplicates(["file_name", "sheet_row", "sheet_col"])
    heads = header_rows(cells)
    tagged = cells.join(heads, "file_name")
    names = (tagged.where(F.col("sheet_row") == F.col("header_row"))
             .select("file_name", "sheet_col", header_name(F.col("value")).alias("column_name"))
             .where((F.col("column_name") != "") & (F.col("column_name") != "nan")
                    & ~F.col("column_name").startswith("unnamed")))
    body = tagged.where(F.col("sheet_row") > F.col("header_row"))
    fields = body.join(names, ["file_name", "sheet_col"]).select(
        "file_name", "sheet_row", "column_name", strip_ws(F.col("value")).alias("value"), "is_text")
    return fields, heads


def records(fields: DataFrame, columns: list[str]) -> DataFrame:
    """One record per (file, data row) with the requested fields (NULL when absent)."""
    return fields.groupBy("file_name", "sheet_row").agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns])
