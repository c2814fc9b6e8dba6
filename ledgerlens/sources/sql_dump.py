"""SQL dump files to rows of the multi-row INSERT statements they hold.

Each dump is one row (file name, whole text). The quote-aware split into
statements and tuples runs in ``mapInPandas`` — one file per task step, never
the whole set of dumps in one place — and emits each tuple as parallel arrays
of column names and value texts. Spark then maps positions to named, typed
columns. A file that cannot be tokenised is reported and skipped.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

TUPLE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("table_name", StringType()),
    StructField("statement", IntegerType()),
    StructField("tuple", IntegerType()),
    StructField("columns", ArrayType(StringType())),
    StructField("values", ArrayType(StringType())),
    StructField("error", StringType()),
])

_INSERT = re.compile(r"^\s*INSERT\s+INTO\s+`?([A-Za-z0-9_]+)`?\s*(\(([^)]*)\))?\s*VALUES\s*", re.IGNORECASE | re.DOTALL)


class DumpSyntaxError(ValueError):
    pass


def split_statements(text: str) -> list[str]:
    """Statements split at semicolons outside single quotes, with ``--`` comment lines removed."""
    text = text.replace("\r\n", "\n")
    out, buf, i, n, quoted, line_start = [], [], 0, len(text), False, True
    while i < n:
        ch = text[i]
        if quoted:
            buf.append(ch)
            if ch == "'":
                if i + 1 < n and text[i + 1] == "'":
                    buf.append("'")
                    i += 1
                else:
                    quoted = False
            i += 1
            continue
        if line_start and text.startswith("--", i):
            j = text.find("\n", i)
            i = n if j < 0 else j + 1
            continue
        if ch == "'":
            quoted = True
            buf.append(ch)
        elif ch == ";":
            out.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        line_start = ch == "\n" or (line_start and ch in " \t")
        i += 1
    if quoted:
        raise DumpSyntaxError("unterminated quoted string")
    tail = "".join(buf)
    if tail.strip():
        out.append(tail)
    return out


def parse_tuples(body: str) -> list[list[str | None]]:
    """Values of each parenthesised tuple; quoted text unescaped, bare NULL as None, numbers as text."""
    rows, i, n = [], 0, len(body)
    while i < n:
        ch = body[i]
        if ch in " \t\n\r,":
            i += 1
            continue
        if ch != "(":
            raise DumpSyntaxError(f"expected '(' at offset {i}")
        i += 1
        vals: list[str | None] = []
        while True:
            while i < n and body[i] in " \t\n\r":
                i += 1
            if i >= n:
                raise DumpSyntaxError("unterminated tuple")
            if body[i] == "'":
                i += 1
                part = []
                while True:
                    if i >= n:
                        raise DumpSyntaxError("unterminated quoted value")
                    if body[i] == "'":
                        if i + 1 < n and body[i + 1] == "'":
                            part.append("'")
                            i += 2
                            continue
                        i += 1
                        break
                    part.append(body[i])
                    i += 1
                vals.append("".join(part))
            else:
                j = i
                while j < n and body[j] not in ",)":
                    j += 1
                tok = body[i:j].strip()
                vals.append(None if tok.upper() == "NULL" else tok)
                i = j
            while i < n and body[i] in " \t\n\r":
                i += 1
            if i < n and body[i] == ",":
                i += 1
                continue
            if i < n and body[i] == ")":
                i += 1
                break
            raise DumpSyntaxError(f"unexpected text at offset {i}")
        rows.append(vals)
    return rows


def dump_tuples(file_name: str, text: str, tables: set[str] | None) -> list[dict]:
    out = []
    for s_i, stmt in enumerate(split_statements(text)):
        m = _INSERT.match(stmt)
        if not m:
            continue
        table = m.group(1).lower()
        if tables is not None and table not in tables:
            continue
        cols = [c.strip().strip("`").strip() for c in m.group(3).split(",")] if m.group(3) else []
        for t_i, vals in enumerate(parse_tuples(stmt[m.end():])):
            out.append({"file_name": file_name, "table_name": table, "statement": s_i, "tuple": t_i,
                        "columns": cols, "values": vals, "error": None})
    return out


def insert_tuples(dumps: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Every tuple of the named tables' INSERTs, plus one error row per unparsable file."""
    wanted = {t.lower() for t in tables} if tables else None

    def run(batches):
        for pdf in batches:
            rows = []
            for name, text in zip(pdf["file_name"], pdf["content"]):
                try:
                    rows.extend(dump_tuples(name, text or "", wanted))
                except DumpSyntaxError as e:
                    rows.append({"file_name": name, "table_name": None, "statement": None, "tuple": None,
                                 "columns": None, "values": None, "error": str(e)})
            yield pd.DataFrame(rows, columns=TUPLE_SCHEMA.fieldNames())

    return dumps.select("file_name", "content").mapInPandas(run, TUPLE_SCHEMA)


def table_rows(tuples: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Named columns of one table's tuples; a column missing from a statement is NULL."""
    t = tuples.where((F.col("table_name") == table.lower()) & F.col("error").isNull())
    picks = []
    for c in columns:
        pos = F.array_position(F.col("columns"), c).cast("int")
        picks.append(F.when(pos > 0, F.try_element_at(F.col("values"), pos)).alias(c))
    return t.select("file_name", *picks)


PROFIT_LOSS_INSERT_COLUMNS = ["id", "company_id", "year", "sales", "expenses", "operating_profit", "interest",
                              "net_profit", "eps", "dividend_payout"]
COMPANY_INSERT_COLUMNS = ["id", "company_name", "sector"]


def profit_loss_inserts(tuples: DataFrame) -> DataFrame:
    rows = table_rows(tuples, "profitandloss", PROFIT_LOSS_INSERT_COLUMNS)
    return rows.withColumn("id", F.col("id").try_cast("long"))


def company_inserts(tuples: DataFrame) -> DataFrame:
    return table_rows(tuples, "companies", COMPANY_INSERT_COLUMNS)


def dump_errors(tuples: DataFrame) -> DataFrame:
    return tuples.where(F.col("error").isNotNull()).select("file_name", "error")
