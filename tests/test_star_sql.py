"""Dimensions and bridges equal their reference SQL; keys are unique; bridges have no orphans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartlake.operators import chart, documents, star
from chartlake.plans import catalog
from chartlake.sources import payloads
from tests.compare import assert_same

STAGING = documents.staging_sql(chart.VALIDATE_IDS_SQL, payloads.CURRENT_PAYLOADS_SQL)
GOLD = star.gold_sql(STAGING)

KEYS = {
    "dim_content": ["content_id"], "dim_person": ["person_id"], "dim_genre": ["genre_name"],
    "dim_interest": ["interest_name"], "dim_company": ["company_id"], "dim_network": ["network_id"],
    "dim_season": ["content_id", "season_number"], "dim_episode": ["content_id", "season_number", "episode_number"],
}


@pytest.mark.parametrize("name", sorted(GOLD))
def test_gold_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(catalog, name)(spark, sf001), sf001, GOLD[name])


@pytest.mark.parametrize("name", ["dim_person", "dim_episode", "bridge_person", "dim_content"])
def test_gold_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), odd, GOLD[name])


@pytest.mark.parametrize("name", sorted(KEYS))
def test_dimension_keys_are_unique(spark, odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert df.groupBy(*KEYS[name]).count().filter("count > 1").count() == 0


def test_episode_keys_unique_and_never_truncated(spark, odd):
    ep = catalog.dim_episode(spark, odd)
    assert ep.filter(F.col("episode_key").isNotNull()).groupBy("episode_key").count().filter("count > 1").count() == 0
    wide = ep.filter(F.col("episode_number") >= 100).select("episode_key", "episode_number").collect()
    assert all(r.episode_key.endswith(f"_E{r.episode_number}") for r in wide)


def test_dedupe_keeps_the_fullest_row(spark):
    rows = [("p1", "Ann", None, None), ("p1", "Ann", "h", "poster"), ("p1", "Anne", "h", "poster"), (None, "x", None, None),
            (None, "y", None, None)]
    df = spark.createDataFrame(rows, "person_id string, person_name string, person_homepage string, person_poster string")
    got = sorted(star.dim_person(df).collect(), key=lambda r: str(r.person_id))
    assert [tuple(r) for r in got] == [(None, "x", None, None), ("p1", "Ann", "h", "poster")]


def test_bridges_have_no_orphans(spark, sf001):
    m = catalog._model(spark, sf001)
    for bridge, dims in [("bridge_genre", [("dim_genre", "genre_name")]), ("bridge_person", [("dim_person", "person_id")]),
                         ("bridge_company", [("dim_company", "company_id")]), ("bridge_network", [("dim_network", "network_id")]),
                         ("bridge_interest", [("dim_interest", "interest_name")])]:
        b = m.tables[bridge]
        assert b.join(m.dim_content, "content_id", "left_anti").count() == 0
        for d, k in dims:
            assert b.join(m.tables[d], k, "left_anti").count() == 0
