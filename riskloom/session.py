"""Session construction and the shared work folder.

Jobs that write intermediate tables (snapshots, bundles, staging files, stream checkpoints)
put them under the folder named by ``spark.checkpoint.dir``, which on a cluster must be a
shared file system.  Only a local-mode session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume: UTC, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When neither is
    set and the session runs in local mode, a private folder is created and registered; on a
    cluster the setting is required, because a machine-local folder would not be shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        base = tempfile.mkdtemp(prefix="riskloom-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` as Parquet under the checkpoint root and return the re-read table.

    Used where an intermediate result feeds several passes (counts, samples, windows): later
    passes scan the written table instead of recomputing its lineage, and a lost executor
    recomputes from the written files rather than from the source.  The shuffle files of the write
    go as soon as it is done, as nothing reads them again; they would stay on the executors' disks
    until the driver collects garbage.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)
