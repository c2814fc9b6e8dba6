"""Paged listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order: list[Column], number: int, size: int = 20) -> DataFrame:
    """Page ``number`` (1-based) of ``df`` in ``order``, with each row's 1-based position.

    ``order`` must be a total order. ``orderBy().offset().limit()`` plans as a
    take-ordered step, so only the rows up to the page's end leave each
    partition; the position window then runs over at most ``size`` rows.
    """
    if number < 1 or size < 1:
        raise ValueError("page number and size must be positive")
    start = (number - 1) * size
    rows = df.orderBy(*order).offset(start).limit(size) if start else df.orderBy(*order).limit(size)
    return rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("long"))
