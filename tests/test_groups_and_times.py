"""Free groupings, as-of joins, stored sketches and converted files, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from chartlake import schemas
from chartlake.operators import grouped, history, popularity, sketches
from chartlake.operators.asof import as_of
from chartlake.plans import catalog, jobs, model
from chartlake.session import scratch_path
from chartlake.sources.tables import read_table
from tests.compare import assert_same

DAY = dt.date(2026, 6, 2)


def model_of(spark, **tables) -> model.Model:
    """A model with the given rows, as dictionaries, and otherwise empty tables."""
    found = model.Tables({name: (lambda d=ddl: spark.createDataFrame([], d)) for name, ddl in schemas.GOLD.items()})
    for name, rows in tables.items():
        ddl = schemas.FACT if name == "fact_popularity" else schemas.GOLD[name]
        found[name] = spark.createDataFrame([tuple(row.get(c) for c in schemas.column_names(ddl)) for row in rows], ddl)
    return model.Model(found)


@pytest.fixture(scope="module")
def small(spark) -> model.Model:
    """A film, a series with three episodes and a series without any; 'gone' has a reading but no title."""
    def credit(title, person, role):
        return dict(content_id=title, person_id=person, role_type=role)

    def episode(number, minutes, rating, aired):
        return dict(episode_key=f"s{number}", season_key="s", content_id="s", season_number=1, episode_number=number,
                    runtime_minutes=minutes, average_rating=rating, vote_count=10, air_date=aired)

    return model_of(
        spark,
        dim_content=[
            dict(content_id="f", content_type="movie", runtime_minutes=80, average_rating=7.5, revenue=600_000_000, release_date="2026-07-01"),
            dict(content_id="s", content_type="tvSeries", average_rating=8.0, revenue=1, release_date="2020-01-01"),
            dict(content_id="t", content_type="tvSeries", average_rating=5.0),
        ],
        dim_season=[dict(season_key="s", content_id="s", season_number=1)],
        dim_episode=[episode(1, 30, 7.0, "2020-01-01"), episode(2, 41, 8.1, "2021-01-01"), episode(3, None, None, "soon")],
        bridge_genre=[dict(content_id=c, genre_name=g) for c, g in (("f", "Drama"), ("s", "Drama"), ("s", "Crime"), ("s", "Crime"))],
        bridge_company=[dict(content_id=c, company_id=i) for c, i in (("f", 1), ("s", 1), ("t", 2), ("t", 3))],
        bridge_network=[dict(content_id="s", network_id=5), dict(content_id="t", network_id=5)],
        dim_network=[dict(network_id=5, network_name="Five")],
        bridge_person=[credit("f", "p", "director"), credit("f", "p", "actor"), credit("s", "p", "actor")],
        fact_popularity=[
            dict(load_date=DAY, content_id=c, rank=r, popularity=Decimal("1.00"), rank_change=k, is_new_joiner=False, is_leaver=r is None)
            for c, r, k in (("f", 1, -2), ("s", 2, 3), ("t", None, 999), ("gone", 3, 0))
        ] + [dict(load_date=DAY - dt.timedelta(1), content_id="f", rank=9, popularity=Decimal("1.00"), rank_change=0, is_new_joiner=True, is_leaver=False)],
    )


def test_measures_under_any_grouping(small):
    first, last = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    series = 71, 20 + 10, 7.6, first, last  # 7.55 rounds up
    groupings = {"all": [], "type": ["content_type"], "genre": ["genre_name"], "role": ["role_type", "content_type"]}
    rows = {(r.level, r.content_type, r.genre_name, r.role_type): tuple(r)[4:] for r in grouped.measures_by(small, groupings).collect()}
    assert rows == {
        ("all", None, None, None): (6, 1000, 1, 1, 1, 1, *series, 2, None, 7.6),
        ("type", "movie", None, None): (1, -2, 1, 0, 1, 1, None, None, None, None, None, None, 1, 7.5),
        ("type", "tvSeries", None, None): (2, 1002, 0, 1, 0, 0, *series, 2, None, 7.6),
        ("type", None, None, None): (3, 0, 0, 0, 0, 0, None, None, None, None, None, None, None, None),
        ("genre", None, "Drama", None): (3, 1, 1, 1, 1, 1, *series, 1, 2, 7.6),
        ("genre", None, "Crime", None): (2, 3, 0, 1, 0, 0, *series, 1, 1, 7.6),
        ("role", "movie", None, "director"): (1, -2, 1, 0, 1, 1, None, None, None, None, None, None, 1, 7.5),
        ("role", "movie", None, "actor"): (1, -2, 1, 0, 1, 1, None, None, None, None, None, None, 1, 7.5),
        ("role", "tvSeries", None, "actor"): (2, 3, 0, 1, 0, 0, *series, 1, 1, 7.6),
    }


def test_titles_without_a_partner_have_no_group(small):
    rows = grouped.measures_by(small, {"network": ["network_name", "network_id"]}).collect()
    assert [(r.network_name, r.network_id, r.rank_today, r.network_count) for r in rows] == [("Five", 5, 2, 2)]


def test_last_reading_at_or_before_a_time(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 6, day, hour)

    asked = [("a", at(1, 5)), ("a", at(1, 7)), ("a", at(1, 7)), ("a", at(4, 1)), ("a", at(9)), ("b", at(2)), (None, at(2)), ("a", None)]
    read = [("a", at(1, 6), 1), ("a", at(1, 7), 2), ("a", at(1, 7), 3), ("a", at(1, 8), 4), ("a", at(4, 2), 5), ("b", at(3), 6), (None, at(1), 7), ("a", None, 8)]
    rows = spark.createDataFrame(asked, "k string, t timestamp")
    found = as_of(rows, spark.createDataFrame(read, "k string, read_at timestamp, v int"), "k", "t", "read_at", ["v"])
    assert found.columns == ["k", "t", "read_at", "v"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("a", at(1, 5), None, None), ("a", at(1, 7), at(1, 7), 3), ("a", at(1, 7), at(1, 7), 3), ("a", at(4, 1), at(1, 8), 4),
        ("a", at(9), at(4, 2), 5), ("b", at(2), None, None), (None, at(2), None, None), ("a", None, None, None)], key=str)


def test_votes_beside_popularity_equal_reference_sql(spark, sf0001, odd):
    for root in (sf0001, odd):
        assert_same(catalog.votes_with_popularity(spark, root), root, history.VOTES_WITH_POPULARITY_SQL)


def test_sketches_of_days_merge_into_months(spark):
    def ranked(day, numbers):
        return spark.range(*numbers).selectExpr(f"DATE'{day}' AS load_date", "CAST(id AS STRING) AS content_id")

    genres = spark.range(0, 30_000).selectExpr("CAST(id AS STRING) AS content_id", "IF(id % 2 = 0, 'Even', NULL) AS genre_name")
    out = scratch_path(spark, "sketches")
    for day, numbers in (("2026-07-31", (0, 9)), ("2026-06-02", (10_000, 30_000)), ("2026-06-01", (0, 20_000)), ("2026-07-31", (0, 4))):
        jobs.store_daily_sketches(ranked(day, numbers), genres, out)  # the last day is stored again
    rows = sketches.titles_by_period(read_table(spark, out, sketches.SKETCHES), ("month", "year")).collect()
    found = {(r.level, r.period_start.month, r.genre_name): r.titles_approx for r in rows}
    want = {("month", 6, None): 30_000, ("month", 6, "Even"): 15_000, ("month", 7, None): 4, ("month", 7, "Even"): 2,
            ("year", 1, None): 30_000, ("year", 1, "Even"): 15_000}
    assert found.keys() == want.keys()
    assert all(abs(found[k] / want[k] - 1) < 0.05 for k in want)


def test_files_replace_a_raw_table_or_leave_it(spark):
    # Made-up files: an inner list, line breaks, odd texts and a record with an id only; then broken ones.
    folder, out = tempfile.mkdtemp(prefix="files-"), scratch_path(spark, "converted")
    ddl = "id string, popularity double, loaded_at string"

    def write(name, text):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)

    write("a.json", '[{"id":"a","popularity":1.2345678901234567,"loaded_at":""},\n [{"popularity":3,"id":"é \\"[x\\n"}, {"id":"c"}]\n]')
    write("b.json", '[{"id":"a","other":1}]')
    want = [("a", None, None), ("a", 1.2345678901234567, ""), ("c", None, None), ('é "[x\n', 3.0, None)]
    assert jobs.convert_json_files(spark, folder, ddl, out) == jobs.WriteReport(out, 4)
    for broken in ('[{"id":"z"}', '[{"id":"z"}]] junk', '[{"id":"z"}] junk'):
        write("c.json", broken)
        with pytest.raises(PySparkException, match="not valid JSON"):
            jobs.convert_json_files(spark, folder, ddl, out)
    for name in ("a.json", "b.json", "c.json"):
        write(name, "[]")
    with pytest.raises(ValueError):
        jobs.convert_json_files(spark, folder, ddl, out)
    assert sorted(map(tuple, spark.read.schema(ddl).parquet(out).collect()), key=str) == sorted(want, key=str)


def test_time_of_a_reading_without_seconds(spark):
    texts = spark.createDataFrame([("2026-07-01T06:12Z",), ("2026-07-01T06:12+02:00",), ("2026-07-01T06:12:01.5Z",), ("2026-07-01",)], "t string")
    assert [r[0] for r in texts.select(popularity.loaded_time("t").cast("string")).collect()] == [
        "2026-07-01 06:12:00", "2026-07-01 04:12:00", "2026-07-01 06:12:01.5", None]
