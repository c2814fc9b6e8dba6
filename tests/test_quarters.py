"""Quarterly totals on made-up exports."""

from __future__ import annotations

from ledgerlens.jobs.audit import sector_quarter_rollup
from ledgerlens.sources.raw import RAW_SCHEMAS


def test_the_last_delivery_of_a_quarter_counts(spark, tmp_path):
    companies = [(s, s, sector, *[None] * 6, "companies/2026-01-01/a.csv", i) for i, (s, sector) in enumerate([("AA", "Tea"), ("BB", "Tea"), ("CC", None)])]
    spark.createDataFrame(companies, RAW_SCHEMAS["companies"]).write.parquet(f"{tmp_path}/companies.parquet")
    lines = [("aa ", "Jun-23", "1,000", "10", "a", 1), ("AA", "Jun 2023", "1,200", None, "b", 1), ("BB", "Jun 2023", "5", "1", "a", 2),
             ("CC", "Mar 2024", "7", "2", "a", 3), ("AA", "TTM", "9", "9", "a", 4), ("AA", "May 2023", "9", "9", "a", 5), ("ZZ", "Jun 2023", "9", "9", "a", 6)]
    rows = [(s, y, sales, None, None, profit, f"quarterly_results/2026-01-01/{f}.csv", n) for s, y, sales, profit, f, n in lines]
    spark.createDataFrame(rows, RAW_SCHEMAS["quarterly_results"]).write.parquet(f"{tmp_path}/quarterly_results.parquet")
    got = sorted(map(tuple, sector_quarter_rollup(spark, str(tmp_path)).collect()))
    assert got == [("Tea", 2024, 1, 1205, 1), ("Unknown", 2024, 4, 7, 2)]
