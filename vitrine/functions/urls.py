"""URL expressions: paths, slugs, query stripping and category matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATALOG_PREFIX = "/catalog/"


def url_path(c: Column) -> Column:
    """Path part of a URL: after scheme and host, before '?' or '#'; ';params' of the last segment dropped.

    A string without a scheme is read as a path.
    """
    with_scheme = F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    no_scheme = F.regexp_extract(c, r"^([^?#]*)", 1)
    path = F.when(c.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), with_scheme).otherwise(no_scheme)
    return F.regexp_replace(path, r";[^/]*$", "")


def catalog_segment(c: Column) -> Column:
    """First path segment after '/catalog/', else NULL (also NULL when that segment is empty)."""
    path = url_path(c)
    seg = F.split_part(F.substr(path, F.lit(len(CATALOG_PREFIX) + 1)), F.lit("/"), F.lit(1))
    return F.when(path.startswith(CATALOG_PREFIX) & (seg != F.lit("")), seg)


def strip_query(c: Column) -> Column:
    """Drop '?query' and '#fragment'."""
    return F.regexp_replace(c, r"[?#].*$", "")


def last_path_part(c: Column) -> Column:
    """Last '/'-separated part after trailing slashes are removed; a query string stays on."""
    return F.substring_index(F.regexp_replace(c, r"/+$", ""), "/", -1)
