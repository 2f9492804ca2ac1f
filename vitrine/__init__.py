"""vitrine: catalogue ETL for web-shop pages on Spark.

Pages, sitemaps and model answers arrive as tables; the library turns them into an
orderable-variant table, keeps it merged and harmonised, and exports it. All work is
expressed as DataFrame plans so Catalyst can prune, push down and parallelise it.
"""
