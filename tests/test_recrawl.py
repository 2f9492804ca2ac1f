"""What to fetch again and where URLs get lost, from the outputs of the single steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from vitrine.plans import recrawl


def test_due_pages(spark):
    day = dt.datetime(2026, 3, 10, 23, 0)
    fetched = spark.createDataFrame([(u, s, day) for u, s in (("same day", "tier2_complete"), ("before", "tier2_complete"), ("failed", "tier2_failed"),
                                                             ("gone", "skipped_404"), ("back", "skipped_404"), ("odd", "tier2_complete"))],
                                    "url string, status string, last_fetched timestamp")
    given = [("same day", " 2026-03-10T01:00:00+00:00"), ("same day", "2026-01-01"), ("before", "2026-03-09"), ("back", "2027-01-01"),
             ("odd", "2026-13-40"), ("odd", "tomorrow"), ("odd", None), ("unknown", "2030-01-01")]
    modified = recrawl.last_modified(spark.createDataFrame(given, "loc string, lastmod string"))
    got = {r["url"]: (r["reason"], str(r["lastmod"])) for r in recrawl.due_pages(fetched, modified).collect()}
    assert got == {"same day": ("modified", "2026-03-10"), "failed": ("failed", "None"), "back": ("modified", "2027-01-01")}
