"""Spark session settings and the shared work folder.

Jobs that write intermediate tables (history copies, stream stores, graph
iterations) place them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system.  The setting is read from the
session; a local folder is created only in local mode, when the session has
none.  On a cluster a missing setting is an error, since executors on other
machines could not see a folder of the driver's own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelwise") -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Valid JSON may name a key twice; the last one counts.
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise local
    mode gets a fresh local folder, and a cluster an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="parcelwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    This cuts the lineage: a lost executor re-reads the table instead of
    recomputing everything before it, and values that depend on how rows were
    dealt out (such as generated ids) stay fixed for all later uses.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
