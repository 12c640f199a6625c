"""Late, corrected and withdrawn inputs: landing and the fact follow them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chartlake.operators import popularity, ranking
from chartlake.plans import catalog, fact, jobs
from chartlake.session import scratch_path
from chartlake.sources.tables import read_table, table_path
from tests.compare import assert_same

DAY = dt.date(2026, 6, 1)
LANDED = "load_date date, id string, type string, secondary_id string, popularity decimal(10,2)"


def readings(spark, *rows):
    """Readings given as (day number, id, popularity)."""
    return spark.createDataFrame([(DAY + dt.timedelta(d), i, "movie", "1", p) for d, i, p in rows], "load_date date, id string, type string, secondary_id string, p int").select(
        "load_date", "id", "type", "secondary_id", F.col("p").cast("decimal(10,2)").alias("popularity"))


def history(landed):
    return sorted(ranking.rank_history(ranking.daily_rank(popularity.daily_snapshot(landed))).collect(), key=str)


def test_spans_reach_to_the_end_of_a_run():
    day = [DAY + dt.timedelta(n) for n in range(12)]
    days = {*day[:4], *day[5:8], *day[9:12]}
    assert fact.spans_to_restate(days, {day[2], day[3], day[9]}) == [(day[2], day[3]), (day[9], day[11])]
    assert fact.spans_to_restate(days, {day[4], day[6]}) == [(day[4], day[7])]  # a new day joins two runs
    assert fact.spans_to_restate(days, set()) == []


def test_fact_follows_late_new_and_withdrawn_readings(spark):
    out = scratch_path(spark, "fact")
    paths = f"{out}/fact", f"{out}/record", f"{out}/changes"
    first = [(0, "a", 5), (0, "b", 3), (1, "a", 5), (3, "a", 1), (4, "b", 2), (5, "b", 2), (8, "a", 9), (9, "a", 9)]
    steps = [
        first,
        [*first, (0, "c", 9)],  # late: alters day 0 and day 1
        [*first, (0, "c", 9), (2, "b", 4), (10, "b", 1)],  # fills a gap between two runs and adds a day
        [*first, (0, "c", 9), (2, "b", 4), (10, "b", 1), (0, "c", 9)],  # stored twice: alters nothing
        [r for r in first if r[0] != 4],  # a correction that withdraws a whole day and other readings
    ]
    for number, rows in enumerate(steps):
        landed = readings(spark, *rows)
        changes = fact.catch_up_fact(spark, landed, *paths).collect()
        assert sorted(fact.read_fact(spark, paths[0]).collect(), key=str) == history(landed), number
        if number == 1:
            assert {(r.load_date.day, r.content_id, r.change) for r in changes} == {
                (1, "c", "added"), (2, "c", "added"), (1, "a", "changed"), (1, "b", "changed"), (2, "a", "changed")}
        if number == 3:
            assert changes == []
        assert fact.catch_up_fact(spark, landed, *paths).isEmpty()


def test_a_stopped_run_is_repeated(spark, monkeypatch):
    out = scratch_path(spark, "fact")
    paths = f"{out}/fact", f"{out}/record", f"{out}/changes"
    early, late = readings(spark, (0, "a", 5), (1, "a", 5)), readings(spark, (0, "a", 5), (1, "a", 5), (0, "b", 9))
    fact.catch_up_fact(spark, early, *paths)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(fact, "replace_days", stop)
        try:
            fact.catch_up_fact(spark, late, *paths)
        except RuntimeError:
            pass
    assert fact.catch_up_fact(spark, late, *paths).count() == 4
    assert sorted(fact.read_fact(spark, paths[0]).collect(), key=str) == history(late)


def test_catching_up_equals_reference_sql(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(catalog.catch_up_fact(spark, root), root, ranking.caught_up_fact_sql(popularity.DAILY_SNAPSHOT_SQL))


def test_a_day_without_readable_pages_is_emptied(spark):
    # Made-up pages: on the second landing one day's only page is truncated, and its entry without an id is gone.
    root, out = scratch_path(spark, "raw"), scratch_path(spark, "landed")
    at = [dt.datetime(2026, 6, d, 6) for d in (1, 2)]
    for number, body in enumerate(['[{"id":"a","type":"movie"},{"type":"movie"}]', '[{"id":"a"']):
        pages = [(1, "movies", 1, at[0], body), (2, "movies", 1, at[1], '[{"id":"b","type":"movie"}]')]
        spark.createDataFrame(pages, "pull_id long, list_kind string, page int, fetched_at timestamp, body string").write.mode("overwrite").parquet(table_path(root, "chart_pulls"))
        spark.createDataFrame([("b", "7", at[0])], "id string, secondary_id string, looked_up_at timestamp").write.mode("overwrite").parquet(table_path(root, "id_links"))
        report = jobs.land_content_ids(spark, root, f"{out}/ids", None, f"{out}/errors", f"{out}/pages")
        ids = {(r.chart_date.day, r.id) for r in read_table(spark, f"{out}/ids", "id string, chart_date date").collect()}
        errors = read_table(spark, f"{out}/errors", "pull_id long, chart_date date").count()
        bad = read_table(spark, f"{out}/pages", "pull_id long, chart_date date").count()
        assert (ids, report.rows, report.rejected, errors, bad) == [({(1, "a"), (2, "b")}, 2, 1, 1, 0), ({(2, "b")}, 1, 0, 0, 1)][number]
