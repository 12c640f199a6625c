"""Model relationships, people of two sources and replayed runs."""

from __future__ import annotations

import datetime as dt

from chartlake.operators import chart, history
from chartlake.operators.people import match_people
from chartlake.plans import catalog, jobs
from chartlake.schemas import RUN_TITLES
from chartlake.session import scratch_path
from chartlake.sources.tables import read_table
from tests.compare import assert_same
from tests.test_groups_and_times import model_of


def test_keys_without_a_partner_are_counted_and_listed(spark):
    day = dict(load_date=dt.date(2026, 6, 1), rank=1)
    m = model_of(
        spark,
        dim_content=[dict(content_id=c) for c in ("a", "a", "b", None)],
        fact_popularity=[dict(day, content_id=c) for c in ("a", "x", "x", "y", None)] + [dict(content_id="a", load_date=dt.date(2031, 1, 1))],
        bridge_company=[dict(content_id="b", company_id=7)],
    )
    unmatched = scratch_path(spark, "unmatched")
    rows = jobs.check_model(m, unmatched).collect()
    assert len(rows) == 14
    found = {(r.child_table, r.parent_table): tuple(r)[2:] for r in rows}
    assert found["fact_popularity", "dim_content"] == (6, 1, 3, 2, 1, 2)  # nothing refers to b or to the title without an id
    assert found["fact_popularity", "calendar"] == (6, 0, 1, 1, 0, 4017)
    assert found["bridge_company", "dim_company"] == (1, 0, 1, 1, 0, 0)
    assert found["dim_season", "dim_content"] == (0, 0, 0, 0, 1, 4)
    assert found["dim_episode", "dim_season"] == (0, 0, 0, 0, 0, 0)
    assert {tuple(r) for r in spark.read.parquet(unmatched).collect()} == {
        ("fact_popularity", "dim_content", "x", 2), ("fact_popularity", "dim_content", "y", 1),
        ("fact_popularity", "calendar", "2031-01-01", 1), ("bridge_company", "dim_company", "7", 1)}


def test_creators_are_matched_by_shared_titles(spark):
    # Made-up credits: an accent in two forms, a blank at the end, a tie, repeats and credits without an id or a name.
    credits = [
        ("t1", "9", "René Roe", "creator"), ("t1", "9", "René Roe", "creator"), ("t2", "9", "René Roe", "creator"),
        ("t1", "nm2", "RENÉ ROE ", "actor"), ("t2", "nm2", "René Roe", None), ("t1", "nm1", "René Roe", "director"),
        ("t1", "8", "Ann", "creator"), ("t1", "nm4", "ann", "self"), ("t1", "nm3", "ANN", "actor"), ("t2", "nm3", "Ann", "actor"),
        ("t3", "7", "Bo", "creator"), ("t4", "nm5", "Bo", "actor"), ("t3", "", "Bo", "actor"), ("t3", "6", None, "creator"), ("t3", None, "Cy", "creator"),
    ]
    rows = match_people(spark.createDataFrame(credits, "content_id string, person_id string, person_name string, role_type string")).collect()
    assert sorted(map(tuple, rows)) == [("7", None, 0), ("8", "nm3", 1), ("9", "nm2", 2)]


def test_replayed_runs_know_only_earlier_documents(spark, sf0001, odd):
    for root in (sf0001, odd):
        assert_same(catalog.replay_runs(spark, root), root, history.titles_of_runs_sql(chart.LAND_CONTENT_IDS_SQL))
    out, day = scratch_path(spark, "runs"), dt.date(2026, 7, 1)
    jobs.replay_runs(spark, sf0001, out)
    before = read_table(spark, out, RUN_TITLES).count()
    report = jobs.replay_runs(spark, sf0001, out, [day])
    again = read_table(spark, out, RUN_TITLES)
    assert (again.count(), again.filter(again.run_date == day).count()) == (before, report.rows)
