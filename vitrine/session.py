"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every plan in the library assumes. They are SQL settings, so they can be set
# on a running session and apply to the plans built afterwards.
_SQL_SETTINGS = {
    # A map built from repeated keys keeps the last value, as a dict update does.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # So does a JSON object read with its value types.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A Python worker holds a whole Arrow batch and what it makes of it. Pages are long, so bytes count, not rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the library's plans depend on."""
    for key, value in _SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the cluster operator sets it to shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"

