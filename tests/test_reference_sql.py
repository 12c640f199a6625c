"""Each query over the raw tables equals its reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from chartlake.operators import chart, ranking
from chartlake.operators import popularity as pop
from chartlake.plans import catalog
from chartlake.sources import payloads
from tests.compare import assert_same

SNAP = pop.DAILY_SNAPSHOT_SQL

CASES = {
    "land_popularity": (catalog.land_popularity, pop.LANDED_POPULARITY_SQL),
    "daily_snapshot": (catalog.daily_snapshot, pop.DAILY_SNAPSHOT_SQL),
    "latest_snapshot": (catalog.latest_snapshot, pop.LATEST_SNAPSHOT_SQL),
    "daily_rank": (catalog.daily_rank, ranking.daily_rank_sql(SNAP)),
    "rank_history": (catalog.rank_history, ranking.rank_history_sql(SNAP)),
    "previous_day": (catalog.previous_day, ranking.previous_day_sql(SNAP)),
    "chart_movers_latest": (catalog.chart_movers_latest, ranking.chart_movers_sql(SNAP)),
    "chart_stays": (catalog.chart_stays, ranking.chart_stays_sql(SNAP)),
    "rank_volatility": (catalog.rank_volatility, ranking.rank_volatility_sql(SNAP)),
    "fact_for_day": (catalog.fact_for_day, ranking.latest_fact_sql(SNAP)),
    "rank_movement": (catalog.rank_movement, ranking.latest_fact_sql(SNAP, "NOT is_leaver")),
    "leavers": (catalog.leavers, ranking.latest_fact_sql(SNAP, "is_leaver")),
    "build_daily_fact": (catalog.build_daily_fact, ranking.latest_fact_sql(SNAP)),
    "restate_fact_from_day": (catalog.restate_fact_from_day, ranking.restated_fact_sql(SNAP)),
    "chart_entries": (catalog.chart_entries, chart.CHART_ENTRIES_SQL),
    "map_external_ids": (catalog.map_external_ids, chart.MAP_EXTERNAL_IDS_SQL),
    "content_ids": (catalog.content_ids, chart.CONTENT_IDS_SQL),
    "validate_ids": (catalog.validate_ids, chart.VALIDATE_IDS_SQL),
    "land_content_ids": (catalog.land_content_ids, chart.LAND_CONTENT_IDS_SQL),
    "current_payloads": (catalog.current_payloads, payloads.CURRENT_PAYLOADS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["rank_history", "chart_entries", "content_ids", "current_payloads", "land_popularity"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)
