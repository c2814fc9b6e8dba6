"""Data-quality audits of the raw statement exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import (
    amount_parses, fiscal_year_first4, fiscal_year_trailing, is_bracketed, is_missing_token, standardize_period,
)
from ..plans.warehouse import KEY, SPECS
from ..sources.raw import RAW_SCHEMAS, STATEMENT_TABLES, read_raw
from .common import load


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def orphan_statement_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines whose symbol has no company, counted per table and symbol."""
    l_ = load(spark, source_dir)
    known = l_.company_dimension.select("symbol")
    parts = []
    for t in STATEMENT_TABLES:
        c = l_.clean(t).select("table_name", "symbol", "source_file", "source_row")
        parts.append(c.join(known, "symbol", "left_anti"))
    lines = _union(parts).dropDuplicates(["table_name", "source_file", "source_row"])
    return lines.groupBy("table_name", "symbol").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def duplicate_statement_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-periods delivered more than once: distinct lines, distinct versions and the winner."""
    parts = []
    for t in STATEMENT_TABLES:
        spec = SPECS[t]
        c = load(spark, source_dir, (t,)).clean(t).where(F.col("fiscal_year").isNotNull())
        lines = c.dropDuplicates(["source_file", "source_row"])
        parts.append(lines.groupBy("table_name", *KEY).agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_distinct(F.struct(*[F.col(a) for a in spec.amounts])).cast("long").alias("versions"),
            F.max(F.struct("source_file", "source_row")).alias("_w"),
        ))
    return (_union(parts).where(F.col("rows") >= 2)
            .select("table_name", *KEY, "rows", "versions", F.col("_w.source_file").alias("winning_file"),
                    F.col("_w.source_row").alias("winning_row")))


def period_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw period text with its standard form, both fiscal-year rules and a status."""
    raw = _union([read_raw(spark, source_dir, t).select(F.col("year").alias("raw_year")) for t in STATEMENT_TABLES])
    counts = raw.groupBy("raw_year").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    pn = standardize_period(F.col("raw_year"))
    out = counts.select("raw_year", pn.alias("period_name"), "rows")
    out = out.withColumns({
        "fy_first4": fiscal_year_first4(F.col("period_name")),
        "fy_trailing": fiscal_year_trailing(F.col("raw_year")),
    })
    status = (F.when(F.col("period_name").isNull(), F.lit("blank"))
              .when(F.col("period_name") == "TTM", F.lit("ttm"))
              .when(F.col("fy_first4").isNotNull(), F.lit("ok"))
              .otherwise(F.lit("unparsed")))
    return out.select("raw_year", "period_name", "fy_first4", "fy_trailing", status.alias("status"), "rows")


def amount_columns(table: str) -> list[str]:
    """Raw amount fields of a statement table, alias fields included."""
    return [f for f in RAW_SCHEMAS[table].fieldNames()
            if f not in ("company_id", "year", "source_file", "source_row")]


def amount_parse_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and amount column: nulls, missing tokens, parsed, junk and bracketed negatives.

    One wide aggregate per table (a single scan, combined map-side); only the
    small result is unpivoted to one row per column.
    """
    parts = []
    for t in STATEMENT_TABLES:
        raw = read_raw(spark, source_dir, t)
        aggs = [F.count(F.lit(1)).alias("total")]
        for c in amount_columns(t):
            col = F.col(c)
            parsed = amount_parses(col)
            missing = is_missing_token(col)
            aggs += [
                F.sum(F.when(col.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
                F.sum(F.when(missing, 1).otherwise(0)).alias(f"{c}__missing"),
                F.sum(F.when(parsed, 1).otherwise(0)).alias(f"{c}__parsed"),
                F.sum(F.when(col.isNotNull() & ~missing & ~parsed, 1).otherwise(0)).alias(f"{c}__junk"),
                F.sum(F.when(parsed & is_bracketed(col), 1).otherwise(0)).alias(f"{c}__bracketed"),
            ]
        wide = raw.agg(*aggs)
        rows = [F.struct(F.lit(c).alias("column_name"),
                         *[F.col(f"{c}__{m}").cast("long").alias(m)
                           for m in ("nulls", "missing", "parsed", "junk", "bracketed")])
                for c in amount_columns(t)]
        parts.append(wide.select(F.lit(t).alias("table_name"), F.col("total").cast("long").alias("total"),
                                 F.explode(F.array(*rows)).alias("_r"))
                     .select("table_name", "_r.column_name", "total", "_r.nulls", "_r.missing", "_r.parsed",
                             "_r.junk", "_r.bracketed"))
    return _union(parts)
