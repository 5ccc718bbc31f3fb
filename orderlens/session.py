"""Spark session settings and the shared working folder of jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "orderlens", conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one that every executor can reach.  A local-mode
    session without one gets a fresh folder of its own, since there the
    machine's disk is the whole cluster.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def workspace(spark: SparkSession, source: str, *parts: str) -> str:
    """A folder under the shared folder for outputs derived from ``source``."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12] if "://" not in source else hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "orderlens", tag, *parts])


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate results that several branches of a plan
    read, so the large inputs behind them are scanned only once.  The data
    goes to the shared checkpoint folder, so it survives lost executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a large cluster with ``total_cores`` executor cores in all.

    Shuffles start with about three partitions per core and adaptive
    execution merges them towards ``partition_mb`` each; scans split files
    into pieces of the same size, so a task's input fits in executor memory
    whatever the table size.
    """
    size = f"{partition_mb}m"
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
    }
