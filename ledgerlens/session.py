"""Session helpers: building a session and locating the shared storage folder."""

from __future__ import annotations

import tempfile

import xxhash
from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.ledgerlens.warehouse.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerlens") -> SparkSession:
    """A session with the settings the jobs expect: UTC, ANSI, adaptive execution."""
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session that
    names none gets a fresh private folder; a cluster without one is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")


def warehouse_dir(spark: SparkSession, source_dir: str, explicit: str | None = None) -> str:
    """Where the warehouse built from ``source_dir`` lives.

    An explicit folder wins, then ``spark.ledgerlens.warehouse.dir``, then a
    folder under the shared folder keyed by the source, so loads of different
    inputs never share tables.
    """
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/ledgerlens"
    tag = xxhash.xxh64_hexdigest(source_dir.rstrip("/"))
    return f"{base.rstrip('/')}/warehouse-{tag}"
