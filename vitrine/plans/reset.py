"""Start over with empty tables.

A reset writes a new, empty version of the stored variant table and of the crawl work log
(with their stored schemas) into a new folder; the old versions stay where they are, and
later runs read the new folder as their table folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from vitrine.sources.tables import table_path

# Stored schemas: nested values of the variant table are JSON text, times are UTC.
VARIANT_TABLE_SCHEMA = (
    "variant_id bigint, product_group_name string, product_name string, brand string, item_number string, "
    "manufacturer_number string, category_hierarchy string, product_group_url string, price string, "
    "description string, unit_size string, specifications string, availability string, group_description string, "
    "subgroup_name string, image_urls string, alternative_products string, scraped_at timestamp, "
    "extraction_method string, validation_status string, validation_notes string"
)
CRAWL_EVENTS_SCHEMA = (
    "event_id bigint, url string, job_type string, status string, category_slug string, error_msg string, "
    "event_ts timestamp"
)


def reset_tables(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Write empty ``catalog_variants`` and ``crawl_events`` tables under ``out_dir`` (a new folder)."""
    written = {}
    for name, schema in (("catalog_variants", VARIANT_TABLE_SCHEMA), ("crawl_events", CRAWL_EVENTS_SCHEMA)):
        path = table_path(out_dir, name)
        spark.createDataFrame([], schema).write.parquet(path)
        written[name] = path
    return written
