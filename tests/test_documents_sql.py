"""Staging tables built from the raw documents equal their reference SQL."""

from __future__ import annotations

import pytest

from chartlake.operators import chart, documents
from chartlake.plans import catalog
from chartlake.sources import payloads
from tests.compare import assert_same

SQL = documents.staging_sql(chart.VALIDATE_IDS_SQL, payloads.CURRENT_PAYLOADS_SQL)

NAMES = [
    "content_detail", "extract_companies", "extract_networks", "extract_genres", "extract_interests",
    "extract_directors", "extract_cast", "extract_creators", "extract_seasons", "extract_episodes",
    "match_episodes", "union_credits", "enrichment_errors",
]


@pytest.mark.parametrize("name", NAMES)
def test_staging_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(catalog, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", ["content_detail", "extract_cast", "match_episodes", "enrichment_errors", "extract_networks"])
def test_staging_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), odd, SQL[name])
