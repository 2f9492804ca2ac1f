"""History of the variant table: how many items each finished write left, added and removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.plans.indexing import running_total
from vitrine.session import prepare
from vitrine.sources.tables import read_table


def presence_changes(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """``item_number``, ``version_id`` and ``present`` wherever a version put an item into the table or took it out.

    Of several changes of an item in one version, only the last one shows; changes of versions that were never
    finished don't count. An item has a row per version at most, however often it is written.
    """
    known = changes.filter(F.col("op").isin("upsert", "delete")).join(versions.select("version_id"), "version_id", "left_semi")
    after = known.groupBy("item_number", "version_id").agg((F.max_by("op", "change_id") == "upsert").alias("present"))
    before = F.lag("present", 1, False).over(Window.partitionBy("item_number").orderBy("version_id"))
    return after.withColumn("before", before).filter(F.col("present") != F.col("before")).drop("before")


def version_counts(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Per version: job, written_at, and the items in the table after it, added by it and removed by it.

    Versions are not replayed: an item counts from the version that adds it to the one that removes it, so the
    size of the table is a running total of these two ends.
    """
    ends = presence_changes(changes, versions).groupBy("version_id").agg(
        F.count_if("present").alias("rows_added"), F.count_if(~F.col("present")).alias("rows_removed"))
    counted = versions.join(ends, "version_id", "left").fillna(0, ["rows_added", "rows_removed"])
    counted = running_total(counted.withColumn("_net", F.col("rows_added") - F.col("rows_removed")), ["version_id"], "_net", "rows")
    return counted.select("version_id", "job", "written_at", "rows", "rows_added", "rows_removed")


def variant_table_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return version_counts(read_table(spark, base_dir, "variant_versions", ["version_id", "written_at", "job"]),
                          read_table(spark, base_dir, "variant_changes", ["change_id", "version_id", "op", "item_number"]))


# Reference SQL (DuckDB over the stored tables): every version with all items that are in it.
VARIANT_TABLE_VERSIONS_SQL = """
WITH c AS (SELECT item_number, version_id, arg_max(op, change_id) AS op FROM variant_changes
           WHERE op IN ('upsert', 'delete') AND version_id IN (SELECT version_id FROM variant_versions) GROUP BY ALL),
state AS (SELECT v.version_id, c.item_number, arg_max(c.op, c.version_id) = 'upsert' AS now,
                 coalesce(arg_max(c.op, c.version_id) FILTER (WHERE c.version_id < v.version_id) = 'upsert', false) AS before
          FROM variant_versions v JOIN c ON c.version_id <= v.version_id GROUP BY ALL)
SELECT v.version_id, v.job, v.written_at, count(*) FILTER (WHERE now) AS rows,
       count(*) FILTER (WHERE now AND NOT before) AS rows_added, count(*) FILTER (WHERE before AND NOT now) AS rows_removed
FROM variant_versions v LEFT JOIN state USING (version_id) GROUP BY ALL
"""
