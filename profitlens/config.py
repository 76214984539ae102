"""Session settings and the shared folder that jobs write to.

Jobs that write tables (lookup tables, panels, quarantine reports, CSV downloads, stream state)
put them under the folder the cluster names in ``spark.checkpoint.dir``: it is the one location
every executor and the driver can reach. Each run takes a fresh sub-folder, so concurrent runs
never overwrite each other and nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a session should carry for these jobs. Adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; the broadcast threshold
# is the size check behind every lookup join (larger sides fall back to a sort-merge join).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings of ``RECOMMENDED_CONF`` on ``spark`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: a machine-local fallback would
    silently lose data on a cluster.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder shared by the cluster"
        )
    return value.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's output of job ``name``."""
    return f"{shared_dir(spark)}/profitlens/{name}/{uuid.uuid4().hex}"
