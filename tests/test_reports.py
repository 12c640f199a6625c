"""Reports and landing jobs on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators import audit, breakdown, chart, history, measures, profile
from chartlake.plans import catalog, jobs, model
from chartlake.session import scratch_path
from chartlake.sources import fetch
from chartlake.sources.tables import table_path

DAY = dt.date(2026, 6, 2)


def small_model(spark) -> model.Model:
    """Two films and a series: c1 is in two genres, c3 has no reading, 'gone' has a reading but no title."""
    def rows(ddl: str, *given: dict):
        names = schemas.column_names(ddl)
        return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], ddl)

    gold = {name: (lambda d=ddl: spark.createDataFrame([], d)) for name, ddl in schemas.GOLD.items()}
    tables = model.Tables(gold)
    tables["dim_content"] = rows(
        schemas.GOLD["dim_content"],
        dict(content_id="c1", content_type="movie", runtime_minutes=125, vote_count=10, budget=100, revenue=150),
        dict(content_id="c2", content_type="movie", runtime_minutes=45, vote_count=5),
        dict(content_id="c3", content_type="tvSeries", runtime_minutes=125, vote_count=None, budget=0),
    )
    tables["dim_genre"] = rows(schemas.GOLD["dim_genre"], dict(genre_name="Drama"), dict(genre_name="Crime"))
    tables["bridge_genre"] = rows(
        schemas.GOLD["bridge_genre"], dict(content_id="c1", genre_name="Drama"), dict(content_id="c1", genre_name="Crime"),
        dict(content_id="c2", genre_name="Drama"), dict(content_id="c3", genre_name="Crime"),
    )
    fact = [(DAY, "c1", 1, Decimal("9.50"), -2, False, False), (DAY, "c2", 2, Decimal("1.25"), 1, False, False),
            (DAY, "gone", 3, Decimal("0.25"), -1, False, False), (DAY - dt.timedelta(1), "c3", 1, Decimal("7.00"), 0, True, False)]
    order = ["load_date", "content_id", "rank", "popularity", "rank_change", "is_new_joiner", "is_leaver"]
    types = {f.name: f.dataType.simpleString() for f in spark.createDataFrame([], schemas.FACT).schema}
    tables["fact_popularity"] = spark.createDataFrame(fact, ", ".join(f"{c} {types[c]}" for c in order))
    return model.Model(tables)


def test_measures_per_dimension_count_titles_once(spark):
    got = {(r.dimension, r.member): tuple(r)[2:] for r in breakdown.measure_breakdown(small_model(spark)).collect()}
    assert got == {
        ("all", None): (3, Decimal("11.00"), 1, 15, 100, 150, 0.5),
        ("type", "movie"): (2, Decimal("10.75"), 1, 15, 100, 150, 0.5),
        ("type", "tvSeries"): (1, None, None, None, 0, None, None),
        ("type", None): (0, Decimal("0.25"), None, None, None, None, None),
        ("genre", "Drama"): (2, Decimal("10.75"), 1, 15, 100, 150, 0.5),
        ("genre", "Crime"): (2, Decimal("9.50"), 1, 10, 100, 150, 0.5),
    }


def test_slices_combine_in_any_order(spark):
    m = small_model(spark)
    both = model.slice_model(m, genres=["Crime"], dates=[DAY])
    either = [model.slice_model(model.slice_model(m, genres=["Crime"]), dates=[DAY]),
              model.slice_model(model.slice_model(m, dates=[DAY]), genres=["Crime"])]
    want = {r.table_name: r.row_count for r in jobs.table_counts(both).collect()}
    assert (want["dim_content"], want["fact_popularity"], want["bridge_genre"], want["dim_genre"]) == (1, 1, 1, 1)
    for sliced in either:
        assert {r.table_name: r.row_count for r in jobs.table_counts(sliced).collect()} == want
    # A title filter on top doesn't lift the genre filter below it.
    crime_series = model.slice_model(model.slice_model(m, genres=["Crime"]), types=["tvSeries"])
    drama_series = model.slice_model(model.slice_model(m, genres=["Drama"]), types=["tvSeries"])
    assert measures.min_popularity_today(crime_series).first()[0] == Decimal("9.50")
    assert measures.min_popularity_today(drama_series).first()[0] == Decimal("1.25")


def test_labels_are_placed_by_length(spark):
    got = {r.content_id: (r.runtime_display, r.runtime_position, r.total_runtime_series_position)
           for r in profile.label_positions(small_model(spark)).collect()}
    assert got == {"c1": ("2h 5m", 2, 1), "c2": ("45m", 1, 1), "c3": ("2h 5m", 2, 1)}
    votes = spark.createDataFrame([(0,), (999,), (1250,), (999_950,), (1_000_000,), (2_549_999_999,), (None,)], "v bigint")
    assert [r[0] for r in votes.select(profile.votes_label("v")).collect()] == ["0", "999", "1.3 K", "1000.0 K", "1.0 M", "2550.0 M", None]


def test_versions_of_a_title(spark):
    # Made-up documents: a repeat, a change, a truncated body, a change back, and two fetches at one time.
    t = [dt.datetime(2026, 6, d) for d in range(1, 7)]
    old, new = '{"primaryTitle":"A","numVotes":1}', '{"primaryTitle":"A","numVotes":2}'
    rows = [("a", t[0], 200, old), ("a", t[0], 200, old), ("a", t[1], 200, old), ("a", t[2], 200, new), ("a", t[3], 200, '{"prim'),
            ("a", t[4], 200, old), ("a", t[5], 500, None), ("b", t[0], 200, "{}"), ("c", t[0], 200, old), ("c", t[0], 200, new)]
    df = spark.createDataFrame(rows, "id string, fetched_at timestamp, http_status int, body string")
    got = sorted((r.content_id, r.valid_from, r.valid_to, r.is_current, r.fetch_count, r.vote_count) for r in history.title_history(df).collect())
    assert got == [("a", t[0], t[2], False, 2, 1), ("a", t[2], t[4], False, 1, 2), ("a", t[4], None, True, 1, 1), ("c", t[0], None, True, 1, 2)]


def test_fields_of_documents(spark):
    t = dt.datetime(2026, 6, 1)
    bodies = ['{"a":[{"b":1},{"b":"1"},[null]],"C":{}}', '{"a":[],"C":{"d":true}}', '{"a":', None]  # made up, one truncated
    df = spark.createDataFrame([("primary", t + dt.timedelta(i), 200, b) for i, b in enumerate(bodies)] + [("primary", t, 500, '{"x":1}')],
                               "source string, fetched_at timestamp, http_status int, body string")
    got = {(r.path, r.json_type): (r.value_count, r.document_count, r.first_seen.day, r.last_seen.day) for r in audit.document_fields(df).collect()}
    assert got == {
        ("a", "array"): (2, 2, 1, 2), ("a[]", "object"): (2, 1, 1, 1), ("a[]", "array"): (1, 1, 1, 1), ("a[][]", "null"): (1, 1, 1, 1),
        ("a[].b", "number"): (1, 1, 1, 1), ("a[].b", "string"): (1, 1, 1, 1), ("C", "object"): (2, 2, 1, 2), ("C.d", "boolean"): (1, 1, 2, 2),
    }


def test_coverage_of_a_day(spark):
    listed = spark.createDataFrame([(DAY, "a", "1"), (DAY, "b", None), (DAY, "c", "3")], "chart_date date, id string, secondary_id string")
    titles = spark.createDataFrame([("a",), ("x",)], "content_id string")
    later = DAY + dt.timedelta(1)
    snapshot = spark.createDataFrame([(DAY, "a"), (DAY, "b"), (DAY, "x"), (later, "a")], "load_date date, id string")
    got = sorted(tuple(r) for r in audit.run_coverage(listed, titles, snapshot).collect())
    assert got == [(DAY, 3, 2, 1, 2, 1), (later, 0, 0, 0, 0, 1)]


def test_raw_lists_join_pages(spark):
    # Made-up pages: the first page twice, an inner list, a record without an id and a truncated page.
    t = dt.datetime(2026, 6, 2, 6)
    rows = [(1, "movies", 1, t, '[{"id":"old"}]'), (2, "movies", 1, t + dt.timedelta(minutes=1), '[{"id":"a","type":"movie"},[{"type":"movie"}]]'),
            (3, "movies", 2, t, '[{"id":"b"'), (4, "movies", 3, t, '[{"id":"a"},7]'), (5, "series", 1, t, '[{"id":"a"}]')]
    df = spark.createDataFrame(rows, "pull_id bigint, list_kind string, page int, fetched_at timestamp, body string")
    got = sorted((r.list_kind, r.position, r.id, r.type) for r in chart.raw_lists(df).collect())
    assert got == [("movies", 1, "a", "movie"), ("movies", 2, None, "movie"), ("movies", 3, "a", None), ("series", 1, "a", None)]


def test_recorded_lookups_and_their_readings(spark):
    # Made-up answers: a retried key, one that succeeds too late, one not found, a text for a number; 'e' never answers.
    answers = [("a", 1, 503, None), ("a", 2, 200, '{"popularity":1.5}'), ("a", 3, 200, '{"popularity":9}'), ("b", 5, 429, None),
               ("b", 6, 200, "{}"), ("c", 5, 404, "{}"), ("d", 1, 200, '{"popularity":"2"}')]
    responses = spark.createDataFrame([("secondary", *a) for a in answers], "source string, key string, attempt int, http_status int, body string")
    ids = spark.createDataFrame([("tt" + k, "movie", k) for k in "abcde"] + [("tt9", "movie", "a")], "id string, type string, secondary_id string")
    lookups = fetch.recorded_lookups(ids.select(F.lit("secondary").alias("source"), F.col("secondary_id").alias("key")), responses)
    assert {r.key: (r.status, r.attempts) for r in lookups.collect()} == {"a": (200, 2), "b": (429, 5), "c": (404, 5), "d": (200, 1), "e": (None, 5)}
    out, when = scratch_path(spark, "readings"), dt.datetime(2026, 6, 2, 6)
    report = jobs.land_popularity_snapshot(ids, lookups, when, out, out + "-errors")
    assert (report.rows, report.rejected) == (3, 2)
    landed = spark.read.parquet(out)
    assert {(r.id, r.popularity, r.loaded_at) for r in landed.collect()} == {("tta", 1.5, when), ("tt9", 1.5, when), ("ttd", None, when)}
    assert {r.id for r in spark.read.parquet(out + "-errors").collect()} == {"ttb", "tte"}
    with pytest.raises(ValueError):
        jobs.land_popularity_snapshot(ids.limit(0), lookups, when, out, out + "-errors")
    assert spark.read.parquet(out).count() == 3


def test_networks_without_ids(spark):
    out = scratch_path(spark, "staging")
    spark.createDataFrame([("c1", "N"), ("c2", "N"), ("c2", "M"), ("c2", "M")], "content_id string, network_name string").write.parquet(
        table_path(out, "content_network"))
    for name, ddl in schemas.STAGING.items():
        if name != "content_network":
            given = [("c1",), ("c2",)] if name == "content_detail" else []
            rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], ddl).schema[1:]]
            spark.createDataFrame(given, "content_id string").select("content_id", *rest).write.parquet(table_path(out, name))
    gold = scratch_path(spark, "gold")
    counts = {r.table_name: r.row_count for r in jobs.build_star_schema(spark, out, gold).collect()}
    assert (counts["dim_network"], counts["bridge_network"]) == (2, 3)
    names = spark.read.parquet(table_path(gold, "bridge_network")).collect()
    assert {tuple(r) for r in names} == {("c1", "N"), ("c2", "N"), ("c2", "M")}
