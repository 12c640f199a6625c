"""Landing JSON, the semantic model's slicing and import clean-up, and edge rows of shredding."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chartlake.operators import chart, documents, measures, profile
from chartlake.plans import catalog, model
from chartlake.sources import ingest, payloads
from chartlake.sources.tables import read_optional, read_raw, read_table


def test_ingest_inline_and_files_flatten_one_level(spark):
    texts = ['[{"id": "tt1", "type": "movie"}, [{"id": "tt2"}, {"id": "tt3", "type": "tvSeries"}]]', '{"id": "tt4"}']
    rows = ingest.ingest_json(spark, texts, "id string, type string").collect()
    assert sorted((r.id, r.type) for r in rows) == [("tt1", "movie"), ("tt2", None), ("tt3", "tvSeries"), ("tt4", None)]
    folder = tempfile.mkdtemp(prefix="ingest-")
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump([{"id": "x", "type": None}, {"id": "y", "type": "movie"}], fh)
    got = ingest.ingest_json(spark, folder, "id string, type string")
    assert sorted(r.id for r in got.collect()) == ["x", "y"]


def test_ingest_refuses_empty_input(spark):
    with pytest.raises(ValueError):
        ingest.ingest_json(spark, ["[]"], "id string, type string")


def test_write_raw_reports_location_and_count(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="raw-"), "ids")
    df = spark.createDataFrame([("a",), ("b",)], "id string")
    report = ingest.write_raw(df, out)
    assert report.rows == 2 and report.location == out and spark.read.parquet(out).count() == 2


def test_read_optional_only_forgives_a_missing_path(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="opt-"), "absent")
    assert read_optional(spark, missing, "a string").count() == 0
    broken = tempfile.mkdtemp(prefix="opt-")
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("made-up corrupt file for the test")
    with pytest.raises(Exception):
        read_optional(spark, broken, "a string").count()


def test_chart_pages_with_odd_bodies(spark):
    # Made-up pages: nested arrays, a null id, a missing type, an empty page, a truncated page, an object.
    pages = [
        (1, "movies", 1, '[{"id":"tt1","type":"movie"},[{"id":"tt2"},{"id":null,"type":"movie"}],{"id":"tt3","type":"tvMovie"}]'),
        (2, "series", 1, "[]"),
        (3, "series", 2, '[{"id":"tt4","type":"tvSeries"'),
        (4, "series", 3, '{"id":"tt5"}'),
        (5, "series", 4, '[1, "x", null, [[{"id":"deep"}]], {"id":"tt6","type":"tvSeries"}]'),
    ]
    df = spark.createDataFrame(pages, "pull_id bigint, list_kind string, page int, body string").withColumn(
        "fetched_at", F.lit(dt.datetime(2026, 6, 1, 23, 30)).cast("timestamp"))
    got = sorted((r.pull_id, r.position, r.id, r.type) for r in chart.chart_entries(df).collect())
    assert got == [(1, 1, "tt1", "movie"), (1, 2, "tt2", None), (1, 3, None, "movie"), (1, 4, "tt3", "tvMovie"),
                   (5, 1, "tt6", "tvSeries")]
    assert sorted(r.pull_id for r in chart.quarantined_pages(df).collect()) == [3, 4]


def test_current_payload_status(spark):
    # Made-up fetches: a retried failure, an empty body, a truncated body, a later re-fetch, only failures.
    t = dt.datetime(2026, 6, 1, 6, 0)
    rows = [
        ("primary", "a", t, 429, None), ("primary", "a", t + dt.timedelta(seconds=5), 200, '{"primaryTitle":"A"}'),
        ("primary", "b", t, 200, "{}"),
        ("primary", "c", t, 200, '{"primaryTitle":"C",'),
        ("primary", "d", t, 200, '{"v":1}'), ("primary", "d", t + dt.timedelta(days=20), 200, '{"v":2}'),
        ("primary", "e", t, 500, None), ("primary", "e", t, 503, None),
    ]
    df = spark.createDataFrame(rows, "source string, key string, fetched_at timestamp, http_status int, body string")
    got = {r.key: (r.status, r.attempts, r.body) for r in payloads.current_payloads(df).collect()}
    assert got == {"a": ("ok", 2, '{"primaryTitle":"A"}'), "b": ("empty", 1, "{}"), "c": ("malformed", 1, '{"primaryTitle":"C",'),
                   "d": ("ok", 2, '{"v":2}'), "e": ("failed", 2, None)}


def test_outdated_bodies_are_left_out_before_documents_are_grouped(spark):
    # Made-up fetches: a re-fetch, a failed last try, two texts at the same time, only a failure.
    t = dt.datetime(2026, 6, 1, 6, 0)
    later = t + dt.timedelta(days=20)
    rows = [("a", t, 200, "old"), ("a", later, 200, "new"), ("b", t, 200, "good"), ("b", later, 500, "error page"),
            ("c", t, 200, "one"), ("c", t, 200, "two"), ("d", t, 404, "not found")]
    df = spark.createDataFrame(rows, "key string, fetched_at timestamp, http_status int, body string")
    kept = payloads.without_outdated_bodies(df, "key")
    assert kept.columns == df.columns and kept.count() == len(rows)
    assert {r.body for r in kept.collect()} == {"new", "good", "one", "two", None}
    assert {r.key: r.body for r in payloads.current_of_source(df, "primary").collect()} == {"a": "new", "b": "good", "c": "two", "d": None}


def test_documents_chosen_in_place_are_the_current_ones(spark):
    # Made-up fetches: re-fetches, a failed last try, two texts at the same time, a fetch stored twice, only a failure.
    t = dt.datetime(2026, 6, 1, 6, 0)
    later = t + dt.timedelta(days=20)
    rows = [("a", t, 200, '{"v":1}'), ("a", later, 200, '{"v":2}'), ("b", t, 200, '{"v":3}'), ("b", later, 500, "error page"),
            ("c", t, 200, '{"v":4}'), ("c", t, 200, '{"v":5}'), ("d", t, 200, "{"), ("d", t, 200, "{"), ("e", t, 404, "not found"), ("f", t, 200, None)]
    rows += [(f"k{i}", t + dt.timedelta(days=n), 200, f'{{"v":{n}}}') for i in range(300) for n in range(i % 4 + 1)]
    df = spark.createDataFrame(rows, "key string, fetched_at timestamp, http_status int, body string")
    found = payloads.documents_in_place(df)
    expected = payloads.current_of_source(df, "primary").filter("status <> 'failed'").select("key", "status", "body")
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)
    assert {r.key: r.body for r in found.collect() if r.key < "k"} == {"a": '{"v":2}', "b": '{"v":3}', "c": '{"v":5}', "d": "{", "f": None}


def test_shredding_odd_documents(spark):
    # Made-up documents: null arrays, a director who also acts, a numeric creator id, repeated episodes.
    primary = json.dumps({
        "primaryTitle": "T", "averageRating": "n/a", "genres": None,
        "directors": [{"id": "nm1", "fullName": "Dee", "url": "u1"}],
        "cast": [{"id": "nm9", "fullName": "Crew", "job": "casting_director", "characters": None},
                 {"id": "nm1", "fullName": "Dee", "url": "u1", "primaryImage": "p1", "job": "actor", "characters": ["X"]}],
        "episodes": [{"seasonNumber": 1, "episodeNumber": 10, "primaryTitle": "first", "averageRating": "7.5"},
                     {"seasonNumber": 1, "episodeNumber": 10, "primaryTitle": "repeat"},
                     {"episodeNumber": 3, "primaryTitle": "no season"}],
    })
    secondary = json.dumps({"networks": None, "created_by": [{"id": 42, "name": "Cre"}],
                            "production_companies": [{"id": 7, "name": "Co", "logo_path": ""}],
                            "seasons": [{"season_number": 0, "name": "Specials"}, {"season_number": 1, "poster_path": "/p.jpg"}]})
    docs = spark.createDataFrame([("tt1", "tvSeries", "100", primary, secondary)],
                                 "content_id string, content_type string, secondary_id string, p_body string, s_body string")
    from chartlake import schemas
    docs = docs.select("content_id", "content_type", "secondary_id",
                       F.from_json("p_body", schemas.PRIMARY_DOC).alias("p"), F.from_json("s_body", schemas.SECONDARY_DOC).alias("s"))
    assert documents.extract_genres(docs).count() == 0
    assert documents.extract_networks(docs).count() == 0
    assert [r.company_poster for r in documents.extract_companies(docs).collect()] == [None]
    creators = documents.extract_creators(docs).collect()
    assert [(r.person_id, r.order_no, r.role_type) for r in creators] == [("42", 1, "creator")]
    cast = sorted((r.order_no, r.role_type, r.character_names) for r in documents.extract_cast(docs).collect())
    assert cast == [(1, "casting_director", []), (2, "actor", ["X"])]
    detail = documents.content_detail(docs, dt.datetime(2026, 6, 1)).first()
    assert detail.average_rating is None and detail.primary_title == "T"
    seasons = documents.extract_seasons(docs)
    assert sorted(r.season_number for r in seasons.collect()) == [0, 1]
    eps = spark.createDataFrame([("tt1", 1, 10, None, None, None), ("tt1", None, 3, None, None, None), ("tt1", 2, 1, None, None, None)],
                                "content_id string, season_number bigint, episode_number bigint, still_path string, episode_type string, air_date string")
    matched = {(r.season_number, r.episode_number): (r.primary_title, r.average_rating)
               for r in documents.match_episodes(eps, docs).collect()}
    assert matched == {(1, 10): ("first", 7.5), (None, 3): ("no season", None), (2, 1): (None, None)}


def test_slice_model_intersects_predicates(spark, sf001):
    m = catalog._model(spark, sf001)
    genre = m.bridge_genre.first().genre_name
    sliced = model.slice_model(m, genres=[genre], types=["movie"])
    ids = {r.content_id for r in sliced.dim_content.collect()}
    want = {r.content_id for r in m.bridge_genre.filter(F.col("genre_name") == genre)
            .join(m.dim_content.filter("content_type = 'movie'"), "content_id").collect()}
    assert ids == want
    assert sliced.fact.join(sliced.dim_content, "content_id", "left_anti").count() == 0
    # The latest day ignores the slice.
    assert sliced.fact.sparkSession.range(1).select(sliced.latest()).first()[0] == measures.latest_date(m).first()[0]
    totals = measures.total_content(sliced).collect()
    assert sum(r.total_content for r in totals) == len(want)


def test_conform_with_display_names(spark, sf001):
    m = catalog._model(spark, sf001)
    shown = profile.conform(m, display_names=True)
    assert "Title" in shown.dim_content.columns and "Rank" in shown.fact.columns
    assert dict(shown.dim_content.dtypes)["Release Date"] == "date"


def test_sort_by_value_orders_labels_by_minutes(spark):
    df = spark.createDataFrame([("2h", 120), ("45m", 45), ("2h 5m", 125), ("-", None)], "label string, minutes int")
    got = {r.label: r.label_order for r in profile.sort_by_value(df, "label", "minutes").collect()}
    assert got == {"45m": 1, "2h": 2, "2h 5m": 3, "-": 4}


def test_upsert_equals_full_rebuild(spark, sf001):
    from chartlake import schemas
    from chartlake.plans import jobs
    from chartlake.session import scratch_path
    from chartlake.sources.tables import read_table, table_path
    from tests.compare import normalized

    since = "2026-07-15 00:00:00"
    run_ts = model.all_fetches(spark, sf001).agg(F.max("fetched_at")).first()[0]
    stored, merged, full = scratch_path(spark, "s"), scratch_path(spark, "m"), scratch_path(spark, "f")
    jobs.enrich_titles(spark, sf001, f"{stored}/staging", run_ts, fetched_until=since)
    jobs.build_star_schema(spark, f"{stored}/staging", f"{stored}/gold")
    jobs.upsert_dimensions(spark, sf001, stored, since, merged, run_ts)
    jobs.enrich_titles(spark, sf001, f"{full}/staging", run_ts)
    jobs.build_star_schema(spark, f"{full}/staging", f"{full}/gold")
    for name, ddl in schemas.GOLD.items():
        a = read_table(spark, table_path(f"{merged}/gold", name), ddl)
        b = read_table(spark, table_path(f"{full}/gold", name), ddl)
        cols = a.columns
        assert normalized([r.asDict() for r in a.collect()], cols) == normalized([r.asDict() for r in b.collect()], cols), name


def test_options_of_partner_lists_and_counts(spark, sf001):
    m = catalog._model(spark, sf001)
    plain = {r.content_id: r.company_count for r in measures.company_count(m, single_only=False).collect()}
    per_title = {r.content_id: r.n for r in m.bridge_company.groupBy("content_id").agg(F.count("*").alias("n")).collect()}
    assert {k: v for k, v in plain.items() if v is not None} == per_title
    glob = {r.content_id: r.networks for r in measures.top_networks(m, weight="global").collect()}
    reach = {r.network_name: r.n for r in m.bridge_network.join(m.dim_network, "network_id")
             .groupBy("network_name").agg(F.count_distinct("content_id").alias("n")).collect()}
    for text in filter(None, glob.values()):
        names = text.split(", ")
        assert len(names) <= 3 and [reach[x] for x in names] == sorted((reach[x] for x in names), reverse=True)
    top = profile.overall_top(m, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_lazy_model_equals_stored_model(spark, sf0001):
    from tests.compare import normalized

    lazy = model.model_from_raw(spark, sf0001)
    stored = model.built_model(spark, sf0001)
    for name in ["dim_content", "dim_episode", "bridge_person", "dim_person", "fact_popularity"]:
        a, b = lazy.tables[name], stored.tables[name]
        cols = a.columns
        assert normalized([r.asDict() for r in a.collect()], cols) == normalized([r.asDict() for r in b.select(*cols).collect()], cols), name
    for fn in [measures.type_rank_change, measures.top_cast, measures.genre_slice_totals]:
        a, b = fn(lazy), fn(stored)
        cols = a.columns
        assert normalized([r.asDict() for r in a.collect()], cols) == normalized([r.asDict() for r in b.collect()], cols)


def test_profile_written_as_a_table(spark, sf0001):
    from chartlake.plans import jobs
    from chartlake.session import scratch_path
    from tests.compare import normalized

    out = scratch_path(spark, "run")
    jobs.daily_run(spark, sf0001, out)
    jobs.write_fact_history(spark, catalog.rank_history(spark, sf0001), f"{out}/fact_popularity")
    n = jobs.write_content_profile(spark, f"{out}/gold", f"{out}/fact_popularity", f"{out}/content_profile")
    written = spark.read.parquet(f"{out}/content_profile")
    want = catalog.content_profile(spark, sf0001)
    cols = want.columns
    assert n == written.count() == want.count()
    assert normalized([r.asDict() for r in written.collect()], cols) == normalized([r.asDict() for r in want.collect()], cols)


def test_filter_ignoring_measures_on_a_slice(spark, sf001):
    m = catalog._model(spark, sf001)
    genre = m.bridge_genre.first().genre_name
    by_type = model.slice_model(m, types=["movie"])
    # Title filters are lifted for the day's highest popularity...
    assert measures.max_popularity_today(by_type).first()[0] == measures.max_popularity_today(m).first()[0]
    # ...while bridge filters still apply.
    by_genre = model.slice_model(m, genres=[genre])
    in_genre = (m.fact.filter(F.col("load_date") == m.latest())
                .join(m.bridge_genre.filter(F.col("genre_name") == genre), "content_id", "left_semi")
                .agg(F.max("popularity")).first()[0])
    assert measures.max_popularity_today(by_genre).first()[0] == in_genre
    # Ranks are computed on the whole model, then kept for the slice's titles.
    whole = {r.content_id: r.type_rank_today for r in measures.type_rank_today(m).collect()}
    sliced = {r.content_id: r.type_rank_today for r in measures.type_rank_today(by_genre).collect()}
    assert sliced and all(whole[k] == v for k, v in sliced.items())
    gems = {r.content_id: r.hidden_gems_rank for r in measures.hidden_gems_rank(m).collect()}
    sliced_gems = {r.content_id: r.hidden_gems_rank for r in measures.hidden_gems_rank(by_type).collect()}
    assert all(gems[k] == v for k, v in sliced_gems.items())


def test_landing_jobs_report_and_refuse_empty_days(spark, sf0001):
    from chartlake.plans import jobs
    from chartlake.session import scratch_path

    out = scratch_path(spark, "landing")
    report = jobs.land_content_ids(spark, sf0001, f"{out}/ids", errors_path=f"{out}/ids_errors",
                                   quarantine_path=f"{out}/bad_pages")
    bad = chart.quarantined_pages(read_raw(spark, sf0001, "chart_pulls"))
    # A partitioned table without rows holds no file to take a schema from, so it is declared.
    assert read_table(spark, f"{out}/bad_pages", bad.schema).count() == bad.count()
    assert report.location == f"{out}/ids" and report.rows == spark.read.parquet(f"{out}/ids").count()
    with pytest.raises(ValueError):
        jobs.land_content_ids(spark, sf0001, f"{out}/ids", days=["2026-06-24"])
    # A rerun for one day replaces that day only.
    before = spark.read.parquet(f"{out}/ids").count()
    jobs.land_content_ids(spark, sf0001, f"{out}/ids", days=["2026-08-29"])
    assert spark.read.parquet(f"{out}/ids").count() == before
    pulls = jobs.land_popularity(spark, sf0001, f"{out}/pop", f"{out}/pop_bad")
    assert pulls.rows == spark.read.parquet(f"{out}/pop").count()
    assert pulls.rejected == spark.read.parquet(f"{out}/pop_bad").count()


def test_ingest_files_with_nested_lists(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    with open(os.path.join(folder, "page1.json"), "w") as fh:
        fh.write('[{"id": "a", "type": "movie"}, [{"id": "b"}, {"id": "c"}]]')
    with open(os.path.join(folder, "page2.json"), "w") as fh:
        fh.write('[{"id": "d", "type": "tvSeries"}]')
    got = sorted(r.id for r in ingest.ingest_json(spark, folder, "id string, type string").collect())
    assert got == ["a", "b", "c", "d"]
