"""Facts that refer to their dimensions by key, and the check that every key has its row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .warehouse import WarehouseLoad, number_periods


def referenced(key: str, *what: str) -> Column:
    """``key``, found by a left join; a row without one stops the job and names what it refers to."""
    missing = F.concat(F.lit(f"no {key} for "), F.concat_ws(" ", *what))
    return F.when(F.col(key).isNull(), F.raise_error(missing).cast("long")).otherwise(F.col(key)).alias(key)


def keyed_companies(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Company rows with the ``sector_id`` of their sector; a company without a sector has none."""
    found = companies.join(sectors, "sector_name", "left")
    sector = F.when(F.col("sector_name").isNotNull(), referenced("sector_id", "sector_name"))
    return found.select(*companies.columns, sector.cast("int").alias("sector_id"))


def loaded_periods(load: WarehouseLoad, tables: list[str]) -> DataFrame:
    """The numbered periods of all lines that load. Each of them has a fact row, so the facts needn't exist yet."""
    lines = [load.reasoned(t).where(F.size("reasons") == 0).select("fiscal_year", "period_name") for t in tables]
    return number_periods(reduce(DataFrame.unionByName, lines).distinct())


def keyed_fact(fact: DataFrame, companies: DataFrame, periods: DataFrame) -> DataFrame:
    """The fact with ``company_key`` and ``year_id`` in front."""
    found = (fact.join(companies.select("symbol", "company_key"), "symbol", "left")
             .join(periods.select("fiscal_year", "period_name", "year_id"), ["fiscal_year", "period_name"], "left"))
    return found.select(referenced("company_key", "symbol"), referenced("year_id", "period_name").cast("int").alias("year_id"), *fact.columns)
