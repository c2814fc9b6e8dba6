"""Versioned Parquet table store for the warehouse.

Spark cannot overwrite a path it is reading, and a failed overwrite would
leave a table half written. Each write therefore goes to a new version folder;
only after the write job commits is the version appended to a manifest table.
Readers take the newest version in the manifest, so a failed write is never
seen and the previous version stays current.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("version", LongType(), False),
    StructField("path", StringType(), False),
    StructField("rows", LongType(), True),
    StructField("written_at", TimestampNTZType(), False),
    StructField("columns", StringType(), True),
])


class TableStore:
    """Named tables under ``root``, each a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, dict] | None = None

    @property
    def _manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _load_versions(self) -> dict[str, dict]:
        if self._versions is None:
            latest = self.manifest().groupBy("table_name").agg(
                F.max_by(F.struct(*MANIFEST_SCHEMA.fieldNames()), F.col("version")).alias("m"))
            self._versions = {r["table_name"]: r["m"].asDict() for r in latest.collect()}
        return self._versions

    def current(self, name: str) -> dict | None:
        """The newest committed version of ``name`` (the manifest is read once per store)."""
        return self._load_versions().get(name)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        cur = self.current(name)
        if cur is None:
            raise KeyError(f"table {name!r} has not been written under {self.root}")
        reader = self.spark.read
        if cur["columns"]:  # an empty partitioned table has no file to take them from
            reader = reader.schema(StructType.fromJson(json.loads(cur["columns"])))
        return reader.parquet(cur["path"])

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              count_rows: bool = False) -> str:
        """Write ``df`` as the next version of ``name`` and make it current on success."""
        cur = self.current(name)
        version = 1 if cur is None else cur["version"] + 1
        path = f"{self.root}/{name}/v{version:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count() if count_rows else None
        columns = df.schema.json()
        entry = self.spark.createDataFrame(
            [(name, version, path, rows, _dt.datetime.now(_dt.UTC).replace(tzinfo=None), columns)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path)
        self._load_versions()[name] = {"table_name": name, "version": version, "path": path, "rows": rows,
                                       "columns": columns}
        return path

    def replace(self, df: DataFrame, name: str, **kw) -> DataFrame:
        """Fully replace a table and return the stored rows."""
        self.write(df, name, **kw)
        return self.read(name)
