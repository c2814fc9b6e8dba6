"""Statement exports as CSV text, whatever names and column order their headers use."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard column names and the other names that exports use for them, the likeliest first.
ALIASES = {
    "symbol": ("company_id", "ticker", "stock_symbol", "id"),
    "revenue": ("sales", "total_income", "revenue_from_operations", "turnover"),
    "net_profit": ("pat", "profit_after_tax", "net_income"),
    "expenses": ("total_expenses", "expenditure"),
    "operating_profit": ("ebitda", "pbit"),
    "borrowings": ("total_debt", "debt", "long_term_borrowings"),
    "equity_capital": ("share_capital",),
    "reserves": ("retained_earnings", "reserves_and_surplus"),
}


def standard_header(names: list[str]) -> dict[str, int]:
    """Standard column names with their positions; nameless columns are left out, and of equal names the first counts."""
    found: dict[str, int] = {}
    for i, name in enumerate(names):
        found.setdefault(name.strip().lower().replace(" ", "_").replace(".", ""), i)
    found.pop("", None)
    for standard, others in ALIASES.items():
        if standard not in found and (other := next((o for o in others if o in found), None)):
            found[standard] = found.pop(other)
    return found


def file_fields(content: str) -> tuple[list[tuple[int, str, str]], str | None]:
    """The non-empty fields of one file as (record, column, value), or none and the reason if it can't be read."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))  # a field may be as long as its file
    records = csv.reader(io.StringIO(content, newline=""), strict=True)
    out = []
    try:
        names = next(records, [])
        columns = standard_header(names)
        for n, record in enumerate(records, 1):
            if len(record) > len(names):
                return [], f"record {n} has {len(record)} fields, the header {len(names)}"
            fields = [(n, c, record[i]) for c, i in columns.items() if i < len(record) and record[i]]
            out += fields if any(c == "symbol" and v.strip() for _, c, v in fields) else []
    except csv.Error as e:
        return [], str(e)
    return out, None


def csv_fields(files: DataFrame) -> DataFrame:
    """One row per non-empty field of each file, or one row with the ``error`` of an unreadable file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file_name", pa.string()), ("record", pa.int64()), ("column_name", pa.string()),
                            ("value", pa.string()), ("error", pa.string())])
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                fields, error = file_fields(content)
                rows = [(name, *f, None) for f in fields] if error is None else [(name, None, None, None, error)]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return files.select("file_name", "content").mapInArrow(
        run, "file_name string, record long, column_name string, value string, error string")


def statement_records(fields: DataFrame, table: str) -> DataFrame:
    """The records of one statement type as raw text columns with standard names."""
    own = fields.where(F.regexp_extract("file_name", r"/([a-z]+)_[^/]*$", 1) == table)
    names = sorted(r[0] for r in own.where("column_name IS NOT NULL").select("column_name").distinct().collect())
    if not names:
        return own.select(F.col("file_name").alias("source_file"), F.col("record").alias("source_row")).where("false")
    return (own.groupBy(F.col("file_name").alias("source_file"), F.col("record").alias("source_row"))
            .pivot("column_name", names).agg(F.first("value")))
