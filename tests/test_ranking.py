"""Rank history: hand-made days, a day-by-day replay, and the daily and restatement jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from chartlake.operators import popularity as pop
from chartlake.operators import ranking
from chartlake.plans import catalog, jobs

D = dt.date


def _snapshot(spark, rows):
    return spark.createDataFrame(
        [(d, i, "movie", Decimal(str(p)) if p is not None else None) for d, i, p in rows],
        "load_date date, id string, type string, popularity decimal(10,2)",
    )


def replay(snapshot_rows, carry_leavers=True):
    """The fact built day by day, exactly as the daily job would run."""
    by_day = {}
    for d, i, p in snapshot_rows:
        by_day.setdefault(d, []).append((i, p))
    fact = {}
    out = []
    for d in sorted(by_day):
        ordered = sorted(by_day[d], key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        prev = fact.get(d - dt.timedelta(days=1), {})
        today = {}
        for rank, (i, p) in enumerate(ordered, start=1):
            pr = prev.get(i, (None,))[0]
            row = (d, i, rank, p, 0 if pr is None else rank - pr, pr is None, False)
            today[i] = (rank, row)
            out.append(row)
        for i, (pr, prow) in prev.items():
            if i not in today:
                if not carry_leavers and prow[6]:
                    continue
                row = (d, i, None, 0, 999, False, True)
                today[i] = (None, row)
                out.append(row)
        fact[d] = today
    return out


# Five chart days with a tie, a carried leaver, a return and a missed day.
EDGE_DAYS = [
    (D(2024, 1, 1), "a", 30), (D(2024, 1, 1), "b", 20), (D(2024, 1, 1), "c", 10),
    (D(2024, 1, 2), "b", 40), (D(2024, 1, 2), "a", 30), (D(2024, 1, 2), "d", 30),
    (D(2024, 1, 3), "a", 50), (D(2024, 1, 3), "b", 40),
    (D(2024, 1, 4), "c", 60), (D(2024, 1, 4), "a", 50),
    (D(2024, 1, 6), "a", 10),
]


def _rows(df):
    return sorted(
        (r.load_date, r.content_id, r.rank, float(r.popularity) if r.popularity is not None else None,
         r.rank_change, r.is_new_joiner, r.is_leaver)
        for r in df.collect()
    )


def _norm(rows):
    return sorted((d, i, r, float(p) if p is not None else None, c, j, lv) for d, i, r, p, c, j, lv in rows)


def test_edge_days_match_the_expected_fact(spark):
    fact = ranking.rank_history(ranking.daily_rank(_snapshot(spark, EDGE_DAYS)))
    got = {(r[0], r[1]): r for r in _rows(fact)}
    assert got[(D(2024, 1, 2), "a")][2:5] == (2, 30.0, 1)
    assert got[(D(2024, 1, 2), "d")][2:6] == (3, 30.0, 0, True)
    assert got[(D(2024, 1, 3), "c")][6] and got[(D(2024, 1, 3), "d")][6]
    assert got[(D(2024, 1, 4), "c")][2:6] == (1, 60.0, 0, True)
    assert {k[1] for k in got if k[0] == D(2024, 1, 4) and got[k][6]} == {"b", "d"}
    assert [k for k in got if k[0] == D(2024, 1, 6)] == [(D(2024, 1, 6), "a")]
    assert got[(D(2024, 1, 6), "a")][5] is True
    assert _rows(fact) == _norm(replay(EDGE_DAYS))


def test_leavers_once_when_not_carried(spark):
    fact = ranking.rank_history(ranking.daily_rank(_snapshot(spark, EDGE_DAYS)), carry_leavers=False)
    assert _rows(fact) == _norm(replay(EDGE_DAYS, carry_leavers=False))


def test_null_popularity_ranks_last(spark):
    rows = [(D(2024, 1, 1), "x", None), (D(2024, 1, 1), "y", 1), (D(2024, 1, 1), "z", 1)]
    got = {r.content_id: r.rank for r in ranking.daily_rank(_snapshot(spark, rows)).collect()}
    assert got == {"y": 1, "z": 2, "x": 3}


def test_history_equals_day_by_day_replay(spark, sf001):
    snap = catalog.daily_snapshot(spark, sf001)
    snap_rows = [(r.load_date, r.id, r.popularity) for r in snap.collect()]
    fact = catalog.rank_history(spark, sf001)
    assert _rows(fact) == _norm(replay(snap_rows))


def test_active_ranks_are_one_to_n(spark, sf001):
    fact = catalog.rank_history(spark, sf001).filter(~F.col("is_leaver"))
    bad = fact.groupBy("load_date").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                                        F.count_distinct("rank").alias("d")).filter("lo <> 1 OR hi <> n OR d <> n")
    assert bad.count() == 0


def test_ranks_do_not_depend_on_partitioning(spark, sf001):
    snap = catalog.daily_snapshot(spark, sf001)
    a = _rows(ranking.rank_history(ranking.daily_rank(snap.repartition(1))))
    b = _rows(ranking.rank_history(ranking.daily_rank(snap.repartition(13, "id"))))
    assert a == b


def test_daily_job_is_idempotent_and_matches_history(spark, sf001):
    fact_path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    history = catalog.rank_history(spark, sf001)
    latest = history.agg(F.max("load_date")).first()[0]
    jobs.write_fact_history(spark, history.filter(F.col("load_date") < F.lit(latest)), fact_path)
    first = _rows(jobs.build_daily_fact(spark, sf001, fact_path))
    second = _rows(jobs.build_daily_fact(spark, sf001, fact_path))
    want = _rows(history.filter(F.col("load_date") == F.lit(latest)))
    assert first == want and second == want
    assert _rows(jobs.read_fact(spark, fact_path)) == _rows(history)


def test_first_run_without_a_fact_table(spark, sf0001):
    fact_path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "missing")
    rows = jobs.build_daily_fact(spark, sf0001, fact_path).collect()
    assert rows and all(r.is_new_joiner and r.rank_change == 0 and not r.is_leaver for r in rows)


def test_restatement_from_a_day_equals_history(spark, sf001):
    fact_path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    history = catalog.rank_history(spark, sf001)
    days = sorted(r[0] for r in history.select("load_date").distinct().collect())
    from_day = days[len(days) // 2]
    # Earlier days are correct; later days hold stale values that must be replaced.
    jobs.write_fact_history(spark, history.filter(F.col("load_date") < F.lit(from_day)), fact_path)
    stale = history.filter(F.col("load_date") >= F.lit(from_day)).withColumn("rank_change", F.lit(12345))
    jobs.write_fact_history(spark, stale, fact_path)
    got = _rows(jobs.restate_fact_from_day(spark, sf001, fact_path, from_day))
    assert got == _rows(history.filter(F.col("load_date") >= F.lit(from_day)))
    again = _rows(jobs.restate_fact_from_day(spark, sf001, fact_path, from_day))
    assert again == got
    assert _rows(jobs.read_fact(spark, fact_path)) == _rows(history)


def test_late_data_restatement_query_equals_history(spark, sf001):
    got = _rows(catalog.restate_fact_from_day(spark, sf001))
    days = {r[0] for r in got}
    history = catalog.rank_history(spark, sf001).filter(F.col("load_date").isin(sorted(days)))
    assert got and got == _rows(history)


def test_landing_quarantines_bad_rows(spark):
    pulls = spark.createDataFrame(
        [("t1", "movie", "1", 1.005, "2026-06-01T06:12:03.120Z"),
         ("t1", "movie", "1", 2.675, "2026-06-01T23:59:59+00:00"),
         (None, "movie", "1", 3.0, "2026-06-01T06:00:00Z"),
         ("", "movie", "1", 3.0, "2026-06-01T06:00:00Z"),
         ("t2", "movie", "1", 4.0, ""),
         ("t3", "movie", "1", 5.0, None),
         ("t4", "movie", "1", 6.0, "not a time"),
         ("t5", None, None, None, "2026-06-02T00:00:00Z")],
        "id string, type string, secondary_id string, popularity double, loaded_at string",
    ).withColumn("ingested_at", F.current_timestamp())
    good = sorted((r.load_date, r.id, r.popularity) for r in pop.land_popularity(pulls).collect())
    assert good == [(D(2026, 6, 1), "t1", Decimal("1.01")), (D(2026, 6, 1), "t1", Decimal("2.68")),
                    (D(2026, 6, 2), "t5", None)]
    assert pop.quarantined_popularity(pulls).count() == 5


def test_one_day_in_closed_form_equals_history_for_every_day(spark, sf001):
    snap = catalog.daily_snapshot(spark, sf001).checkpoint()
    ranked = ranking.daily_rank(snap).checkpoint()
    history = _rows(ranking.rank_history(ranked))
    days = sorted({r[0] for r in history})
    days_to_check = days[::7] + [days[0] - dt.timedelta(days=1), days[-1], dt.date(2026, 6, 23), dt.date(2026, 6, 24), dt.date(2026, 6, 25)]
    for d in days_to_check:
        got = _rows(ranking.fact_of_day(snap, d))
        assert got == [r for r in history if r[0] == d], d


def test_rank_counts_better_titles_and_breaks_ties_by_id(spark):
    # Made-up day where most titles share one popularity value.
    rows = [(D(2024, 1, 1), f"t{i:04d}", 5 if i % 10 else 7) for i in range(2000)] + [(D(2024, 1, 2), "x", None), (D(2024, 1, 2), "y", 0)]
    got = {(r["load_date"], r["content_id"]): r["rank"] for r in ranking.daily_rank(_snapshot(spark, rows)).collect()}
    want = sorted(rows, key=lambda r: (r[0], r[2] is None, -(r[2] or 0), r[1]))
    first = {day: next(i for i, r in enumerate(want) if r[0] == day) for day in {r[0] for r in rows}}
    assert got == {(day, name): i - first[day] + 1 for i, (day, name, _) in enumerate(want)}


def test_ranks_without_groups_are_numbered_across_tasks(spark):
    from chartlake.operators import measures

    rows = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, v int")
    got = {r["id"]: r["r"] for r in measures.strictly_greater_rank(rows, [], "v", "r").collect()}
    assert got == {i: 1 + sum(j % 7 > i % 7 for j in range(100)) for i in range(100)}
