"""Where a job keeps its intermediate and published data.

Everything a job writes goes under the shared folder named by the session's
``spark.checkpoint.dir``, which a cluster points at storage every executor
sees. Only when the setting is absent (a local session) is a fresh local
folder taken and set.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="cohortline-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, label: str = "run") -> str:
    """A new folder for one run's tables, unique under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cohortline/{label}-{uuid.uuid4().hex[:12]}"


def published_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder of the tables published from one data folder, the same in every run.

    It lies in the folder named by ``spark.checkpoint.dir``, so a later run of
    a job replaces the table an earlier one published. Without that setting it
    lasts as long as the session's own checkpoint folder.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)).rstrip("/")
    name = data_dir.rstrip("/").rsplit("/", 1)[-1]
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{root}/cohortline/published/{name}-{digest}"


# Session settings the jobs are designed for on a large cluster; pass them to
# ``SparkSession.builder.config(...)``. Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time; the
# shuffle partition count is an upper bound that adaptive execution shrinks.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
