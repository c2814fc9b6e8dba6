"""SQL dump and workbook readers on small hand-written inputs."""

from __future__ import annotations

from ledgerlens.sources import csv_export, sql_dump, workbook
from ledgerlens.sources.raw import RAW_SCHEMAS

DUMP = (
    "-- made-up dump for the test\r\n"
    "SET NAMES utf8mb4;\r\n"
    "CREATE TABLE `companies` (`id` varchar(20), `company_name` text, `sector` text);\r\n"
    "INSERT INTO `companies` (`id`, `company_name`, `sector`) VALUES ('ABC', 'A; B (''Best'') & Co, Ltd', 'IT'),\r\n"
    "  ('XYZ', 'X''s', NULL);\r\n"
    "INSERT INTO `profitandloss` (`id`, `company_id`, `year`, `sales`, `expenses`, `operating_profit`, "
    "`interest`, `net_profit`, `eps`, `dividend_payout`) VALUES\r\n"
    "(1, 'ABC', 'Mar 2023', 100.5, 80, 20.5, 0, 15, 1.5, NULL),\r\n"
    "(2, 'ABC', 'Mar 2024', -3, 1, 2, 3, 4, 5, 6);\r\n"
)


def test_statement_split_respects_quotes():
    stmts = sql_dump.split_statements(DUMP)
    inserts = [s for s in stmts if "INSERT" in s]
    assert len(inserts) == 2
    assert "A; B (''Best'') & Co, Ltd" in inserts[0]


def test_tuples_of_both_tables(spark):
    dumps = spark.createDataFrame([("d1.sql", DUMP), ("bad.sql", "INSERT INTO profitandloss (id) VALUES (1, 'x")],
                                  RAW_SCHEMAS["dump_files"])
    tuples = sql_dump.insert_tuples(dumps, ["companies", "profitandloss"])
    pl = sorted(sql_dump.profit_loss_inserts(tuples).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["company_id"], r["year"], r["sales"], r["dividend_payout"]) for r in pl] == [
        (1, "ABC", "Mar 2023", "100.5", None), (2, "ABC", "Mar 2024", "-3", "6")]
    comp = sorted(sql_dump.company_inserts(tuples).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["company_name"], r["sector"]) for r in comp] == [
        ("ABC", "A; B ('Best') & Co, Ltd", "IT"), ("XYZ", "X's", None)]
    errors = sql_dump.dump_errors(tuples).collect()
    assert [r["file_name"] for r in errors] == ["bad.sql"]


def _cells(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["sheet_cells"])


def test_workbook_header_promotion(spark):
    rows = [
        # a title row, a blank row, then the header with odd spellings
        ("w1.xlsx", 0, 0, "Balance Sheet of ABC", True),
        ("w1.xlsx", 2, 0, "Company Id", True), ("w1.xlsx", 2, 1, "Year", True),
        ("w1.xlsx", 2, 3, "Total\nLiabilities", True), ("w1.xlsx", 2, 4, " Other Liabilities ", True),
        ("w1.xlsx", 2, 5, "Other Assets", True),
        ("w1.xlsx", 3, 0, "ABC", True), ("w1.xlsx", 3, 1, "Mar-19", True), ("w1.xlsx", 3, 3, "1,23,456", True),
        ("w1.xlsx", 3, 4, "-", True), ("w1.xlsx", 3, 5, "12.5", False),
        ("w1.xlsx", 5, 0, "Source: made up", True),
        ("w2.xlsx", 0, 0, "company_id", True), ("w2.xlsx", 0, 1, "year", True),
        ("w2.xlsx", 0, 2, "total_liabilities", True),
        ("w2.xlsx", 1, 0, "XYZ", True), ("w2.xlsx", 1, 1, "Mar-20", True), ("w2.xlsx", 1, 2, "7", False),
    ]
    fields, heads = workbook.promote_header(_cells(spark, rows))
    got = {(r["file_name"], r["sheet_row"], r["column_name"]): r["value"] for r in fields.collect()}
    assert got[("w1.xlsx", 3, "company_id")] == "ABC"
    assert got[("w1.xlsx", 3, "total_liabilities")] == "1,23,456"
    assert got[("w1.xlsx", 3, "other_assets")] == "12.5"
    assert got[("w2.xlsx", 1, "total_liabilities")] == "7"
    assert not any(k[0] == "w1.xlsx" and k[1] == 0 for k in got)


def test_csv_fields_of_any_length_are_read():
    long = "x" * 200_000
    assert csv_export.file_fields(f"symbol,note\nABC,{long}\n") == ([(1, "symbol", "ABC"), (1, "note", long)], None)
