"""Idempotent micro-batch sinks on plain Parquet folders.

Each micro-batch writes a new try folder under a folder named after the batch id. A batch
replayed after a failure writes another try; readers take one committed try per batch, so
the replay has no double effect, and nothing written earlier is ever deleted. Readers compact
the batches: the row of the highest batch wins per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine.plans.attempts import committed_parts, new_attempt

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, not the JVM heap), unless already set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def batch_writer(out_dir: str):
    """foreachBatch function writing each micro-batch to a new try folder of ``out_dir/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(f"{out_dir}/batch={batch_id}"))

    return write


def earlier(spark: SparkSession, out_dir: str, batch_id: int, schema: StructType) -> DataFrame:
    """What the batches before ``batch_id`` wrote; a batch that is replayed never sees its own output."""
    tries = [path for n, path in committed_parts(spark, out_dir, "batch").items() if n < batch_id]
    return spark.read.schema(schema).parquet(*tries) if tries else spark.createDataFrame([], schema)


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """Compact keyed update batches: per key, the row of the highest batch.

    Only one committed try per batch is read, so a batch replayed after a failure counts once.
    With no batch written yet (an empty source), the result is empty with ``schema``.
    """
    tries = committed_parts(spark, out_dir, "batch")
    if not tries and schema is not None:
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", out_dir).parquet(*tries.values())
    w = Window.partitionBy(*keys)
    return (df.withColumn("_last", F.max("batch").over(w)).filter(F.col("batch") == F.col("_last"))
            .drop("batch", "attempt", "_last"))
