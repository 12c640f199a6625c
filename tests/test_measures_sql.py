"""Model measures and display columns equal their reference SQL."""

from __future__ import annotations

import pytest

from chartlake.operators import chart, documents, measures, ranking, star
from chartlake.operators import popularity as pop
from chartlake.plans import catalog
from chartlake.sources import payloads
from tests.compare import assert_same

GOLD = star.gold_sql(documents.staging_sql(chart.VALIDATE_IDS_SQL, payloads.CURRENT_PAYLOADS_SQL))
FACT = ranking.rank_history_sql(pop.DAILY_SNAPSHOT_SQL)
SQL = measures.measures_sql(GOLD, FACT)


@pytest.mark.parametrize("name", sorted(SQL))
def test_measure_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(catalog, name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", ["type_rank_change", "top_cast", "avg_series_score", "release_countdown", "genre_slice_totals"])
def test_measure_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(catalog, name)(spark, odd), odd, SQL[name])


def test_landing_quality_matches_reference_sql(spark, odd):
    from chartlake.operators import popularity as pop

    assert_same(catalog.landing_quality(spark, odd), odd, pop.LANDING_QUALITY_SQL)


def test_approximate_daily_titles_within_five_percent(spark, sf001):
    approx = {r.load_date: r.titles_approx for r in catalog.approx_daily_titles(spark, sf001).collect()}
    exact = {r.load_date: r.n for r in catalog.daily_snapshot(spark, sf001).groupBy("load_date").count()
             .withColumnRenamed("count", "n").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
