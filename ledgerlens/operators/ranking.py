"""Ranking, latest-row and top-k operators built on windows and aggregates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def join_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the columns of its row in ``groups``, matched by ``keys``; a NULL key matches NULL."""
    found = groups.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = [df[k].eqNullSafe(found[f"_key_{k}"]) for k in keys]
    return df.join(found, same or F.lit(True), "left").drop(*[f"_key_{k}" for k in keys])


def value_positions(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Where each distinct value stands in the order of its group, one row per (group, value).

    ``below`` and ``equal`` count the group's rows with a smaller and with the same value,
    ``total`` all its rows, ``values_below`` and ``values`` its distinct values. NULL values
    are left out; a NULL in ``group`` is a group of its own.

    A window over a group would sort a large group in one task. Here equal values are counted
    first, and the counts are range partitioned, so a large group spans many tasks. Each task
    sums up its own part; what lies in earlier parts comes from one row per part and group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # stored, since a part's number must not change when a lost task runs again
    counts = (df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("equal"))
              .repartitionByRange(parts, *group, value).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    whole = Window.partitionBy(F.lit(0), *group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("_part", *group).agg(F.sum("equal").alias("_rows"), F.count(F.lit(1)).alias("_values")).select(
        "_part", *group,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_values").over(earlier), F.lit(0)).alias("_values_before"),
        F.sum("_rows").over(whole).alias("total"), F.sum("_values").over(whole).alias("values"))
    here = Window.partitionBy("_part", *group).orderBy(value)
    local = counts.withColumns({
        "_below": F.sum("equal").over(here.rowsBetween(Window.unboundedPreceding, 0)) - F.col("equal"),
        "_values_below": F.row_number().over(here) - 1})
    return join_groups(local, starts, ["_part", *group]).select(
        *group, value, (F.col("_rows_before") + F.col("_below")).alias("below"), "equal", "total",
        (F.col("_values_before") + F.col("_values_below")).alias("values_below"), "values")


def average_percent_rank(df: DataFrame, group: list[str], cols: dict[str, str],
                         task_rows: int = 1_000_000) -> DataFrame:
    """Percentile rank with ties averaged: mean 1-based rank of the tied rows over the group size.

    Values 10, 20, 20, 30 give 0.25, 0.625, 0.625, 1. A NULL value keeps a NULL
    rank and the denominator counts non-NULL values only.

    ``cols`` maps an input column to the name of its rank column. A group of up to ``task_rows``
    rows is ranked in one task, all columns at once, which moves each row only once. A larger
    group is ranked by counted values, which spread over many tasks.
    """
    rows = df.checkpoint(eager=True)
    large = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > task_rows)
             .select(*group, F.lit(True).alias("_large")).checkpoint(eager=True))
    if large.isEmpty():
        return _rank_whole_groups(rows, group, cols)
    marked = join_groups(rows, large, group)
    return _rank_whole_groups(marked.where(F.col("_large").isNull()).drop("_large"), group, cols).unionByName(
        _rank_by_counts(marked.where(F.col("_large")).drop("_large"), group, cols))


def _rank_whole_groups(df: DataFrame, group: list[str], cols: dict[str, str]) -> DataFrame:
    """Percentile ranks where each group fits into one task."""
    def rank(rows: pa.Table) -> pa.Table:
        for src, dst in cols.items():
            column = rows[src].combine_chunks()
            present = column.is_valid().to_numpy(zero_copy_only=False)
            values = column.drop_null().to_numpy(zero_copy_only=False)
            ordered = np.sort(values)
            ranks = np.zeros(len(column))
            ranks[present] = (np.searchsorted(ordered, values) + np.searchsorted(ordered, values, "right") + 1) / (
                2.0 * max(len(values), 1))
            rows = rows.append_column(dst, pa.array(ranks, mask=~present))
        return rows

    schema = StructType([*df.schema.fields, *[StructField(dst, DoubleType()) for dst in cols.values()]])
    return df.groupBy(*group).applyInArrow(rank, schema)


def _rank_by_counts(df: DataFrame, group: list[str], cols: dict[str, str]) -> DataFrame:
    """Percentile ranks of all columns in one pass over counted values, with one row per input row and column."""
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    cells = rows.select("_row", *group, F.explode(F.array(*[
        F.struct(F.lit(dst).alias("_name"), F.col(src).alias("_value")) for src, dst in cols.items()])).alias("_cell"))
    cells = cells.select("_row", *group, "_cell.*")
    at = value_positions(cells, [*group, "_name"], "_value")
    rank = (2 * F.col("below") + F.col("equal") + 1).cast("double") / (2.0 * F.col("total"))
    ranks = join_groups(cells.where(F.col("_value").isNotNull()), at, [*group, "_name", "_value"]).groupBy("_row").agg(
        *[F.max(F.when(F.col("_name") == dst, rank)).alias(dst) for dst in cols.values()])
    return rows.join(ranks, "_row", "left").drop("_row")


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """The newest row per key by ``order`` (ascending columns; the greatest wins).

    Uses ``max_by`` over the ordering tuple, an aggregate that combines
    map-side, instead of a window that would sort every row of a hot key.
    """
    payload = F.struct(*[F.col(c) for c in df.columns if c not in key])
    return (df.groupBy(*key).agg(F.max_by(payload, F.struct(*order)).alias("_r"))
            .select(*key, "_r.*"))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), numbered from 1.

    ``orderBy().limit()`` plans as a take-ordered step: each partition keeps
    its own top k and only those rows reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1 (planned as a group limit)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def global_max(df: DataFrame, col: str) -> Column:
    """The column's maximum as a scalar subquery, evaluated once and shared."""
    return df.select(F.max(col)).scalar()


def dense_rank_desc(df: DataFrame, group: list[str], value: str, rank_col: str) -> DataFrame:
    """``df`` with the dense rank of ``value`` (largest first) within ``group``; NULL values get NULL."""
    ranks = value_positions(df, group, value).select(
        *group, value, (F.col("values") - F.col("values_below")).cast("int").alias(rank_col))
    return join_groups(df, ranks, [*group, value])
