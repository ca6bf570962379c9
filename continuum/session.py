"""Session settings and the shared work folder.

Jobs that must cut lineage or persist an intermediate table write below the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Rows of a stored file at most.  Readings compress so well that files of equal size differ widely in rows; Spark deals
#: small files out by number, so that tasks get about as many rows each.
STORED_ROWS = 250_000

#: How tables with very long texts, such as API pages, are written.  Readers decode up to 4,096 rows of a row
#: group at once, so a group holds few megabytes, and its size is looked at after every few rows.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 16}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "continuum",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running continuum jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="continuum-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/continuum-work/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str, **counts: Column) -> DataFrame | tuple[DataFrame, dict[str, int]]:
    """Write ``df`` to a fresh work folder and return it as read from there.

    With ``counts``, aggregate columns by name, also returns their values, taken while writing.
    """
    path, seen = work_path(df.sparkSession, name), Observation()
    (df.observe(seen, *[c.alias(n) for n, c in counts.items()]) if counts else df).write.option("maxRecordsPerFile", STORED_ROWS).parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return (stored, seen.get) if counts else stored
