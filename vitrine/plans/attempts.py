"""Job outputs written as tries: every try writes a new folder, readers take a committed one.

A restarted job never deletes or rewrites what an earlier try left behind. A try counts as
committed once Spark has written its success marker (the last step of a write), and readers
only read committed tries, so a half-written folder from a lost job is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def new_attempt(path: str) -> str:
    """A fresh folder for one try of writing the output at ``path``."""
    return f"{path.rstrip('/')}/attempt={uuid.uuid4().hex}"


def _committed_tries(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that hold a success marker (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(marker)
    return [] if found is None else sorted(st.getPath().getParent().toString() for st in found)


def committed(spark: SparkSession, path: str) -> str | None:
    """The committed try of the output at ``path`` (the first by name if several), else None."""
    tries = _committed_tries(spark, f"{path.rstrip('/')}/attempt=*")
    return tries[0] if tries else None


def committed_parts(spark: SparkSession, root: str, part: str) -> dict[int, str]:
    """Per numbered part ``<part>=<n>`` under ``root``: the folder of its committed try."""
    out: dict[int, str] = {}
    for t in _committed_tries(spark, f"{root.rstrip('/')}/{part}=*/attempt=*"):
        n = int(t.rstrip("/").split("/")[-2].split("=", 1)[1])
        out.setdefault(n, t)
    return out


def latest_parts(spark: SparkSession, root: str, below: int) -> dict[int, str]:
    """Per ``part=<n>`` folder: the one of the highest committed version ``v=<k>`` under ``root`` with k < ``below``."""
    jvm = spark.sparkContext._jvm
    out: dict[int, str] = {}
    for version, folder in sorted(committed_parts(spark, root, "v").items()):
        if version < below:
            pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/part=*")
            for st in pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern):
                out[int(st.getPath().getName().split("=", 1)[1])] = st.getPath().toString()
    return out
