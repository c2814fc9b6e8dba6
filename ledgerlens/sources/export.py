"""File sinks for review exports: headed CSV and JSON lines.

Each call writes a new folder under ``target`` and never replaces earlier
output, so an export cannot delete files it did not create.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fresh(target: str) -> str:
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S")
    return f"{target.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_csv(df: DataFrame, target: str) -> str:
    """Headed CSV with quoted fields; returns the folder written."""
    path = _fresh(target)
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("quoteAll", False).csv(path))
    return path


def write_json_lines(df: DataFrame, target: str) -> str:
    """One JSON document per line; returns the folder written."""
    path = _fresh(target)
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode("errorifexists").text(path)
    return path
