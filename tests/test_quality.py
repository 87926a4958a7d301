"""Data-quality reports against a brute force and their reference SQL."""

from __future__ import annotations

import unicodedata

from same_rows import assert_same_rows, duck
from skypulse.plans import quality
from skypulse.plans.quality_sql import LAKE_FRESHNESS_BY_CITY_SQL


def test_lake_freshness_matches_reference_sql(spark, sf_small):
    assert_same_rows(quality.lake_freshness_by_city(spark, sf_small), duck(sf_small), LAKE_FRESHNESS_BY_CITY_SQL)
