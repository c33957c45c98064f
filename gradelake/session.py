"""Session settings and the shared scratch location.

Jobs that cut lineage or stage side outputs write under the folder that the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that every
executor and the Spark driver can reach.  When the setting is absent, a folder
inside ``spark.sql.warehouse.dir`` is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files of frames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Target size of one shuffle partition or input split on a cluster.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores_total: int) -> dict:
    """Settings sized for an input of ``input_bytes`` on a cluster with
    ``executor_cores_total`` task slots.

    Shuffles start with enough partitions for about 256 MiB each (at least two
    waves of tasks) and AQE coalesces the small ones; input splits are 256 MiB;
    broadcasts stay at 64 MiB, well inside executor memory.
    """
    partitions = max(2 * executor_cores_total, -(-input_bytes // PARTITION_BYTES))
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for."""
    builder = SparkSession.builder.master(master).appName("gradelake")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the SparkContext, or from ``spark.checkpoint.dir``; the context
    is pointed at the setting when only the setting is present.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: use a folder inside the session's table warehouse, which a
        # cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_gradelake_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint location for one run's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/gradelake-runs/{name}-{uuid.uuid4().hex[:12]}"
