"""The stored model: each table is written when a report first reads it."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chartlake.plans import catalog, model
from chartlake.session import scratch_path
from chartlake.sources.tables import path_exists, table_path


def small_raw(spark) -> str:
    """Raw tables of a film and a series with one season, made up for the test."""
    root, at = scratch_path(spark, "small-raw"), dt.datetime(2026, 1, 1, 6)
    film = {"primaryTitle": "F", "numVotes": 1500, "runtimeMinutes": 90, "genres": ["Drama"]}
    series = {"primaryTitle": "S", "numVotes": 5, "genres": ["Crime"], "episodes": [
        {"seasonNumber": 1, "episodeNumber": n, "runtimeMinutes": 20 + n} for n in (1, 2)]}
    detail = {"budget": 100, "revenue": 250}
    seasons = {"seasons": [{"season_number": 1}]}
    docs = "{} string, fetched_at timestamp, http_status int, body string"
    tables = {
        "chart_pulls": ([(1, "movies", 1, at, json.dumps([{"id": "a", "type": "movie"}, {"id": "b", "type": "tvSeries"}]))],
                        "pull_id long, list_kind string, page int, fetched_at timestamp, body string"),
        "id_links": ([("a", "1", at), ("b", "2", at)], "id string, secondary_id string, looked_up_at timestamp"),
        "popularity_pulls": ([(i, "movie", "1", p, f"2026-01-0{d}T06:00:00Z", at) for i, p, d in (("a", 5.0, 1), ("b", 7.0, 1), ("a", 9.0, 2), ("b", 7.0, 2))],
                             "id string, type string, secondary_id string, popularity double, loaded_at string, ingested_at timestamp"),
        "title_docs": ([("a", at, 200, json.dumps(film)), ("b", at, 200, json.dumps(series))], docs.format("id")),
        "detail_docs": ([("1", at, 200, json.dumps(detail)), ("2", at, 200, json.dumps(seasons))], docs.format("secondary_id")),
        "season_docs": ([("2/season/1", at, 200, json.dumps({"episodes": [{"episode_number": 1}, {"episode_number": 2}]}))], docs.format("doc_key")),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
    return root


def test_merged_titles_equal_a_full_build(spark):
    root = small_raw(spark)
    later = [("a", dt.datetime(2026, 2, 1), 200, json.dumps({"primaryTitle": "F2"})), ("b", dt.datetime(2026, 2, 1), 404, None)]
    spark.createDataFrame(later, "id string, fetched_at timestamp, http_status int, body string").write.mode("append").parquet(table_path(root, "title_docs"))
    for since in ("2025-01-01", "2026-01-15", "2027-01-01"):
        got = {(r.content_id, r.primary_title, r.vote_count) for r in catalog.upsert_dimensions(spark, root, since).collect()}
        assert got == {("a", "F2", None), ("b", "S", 5)}


@pytest.mark.parametrize("name, expected, unread", [
    ("leaderboard", [("a", "movie", "F", 1), ("b", "tvSeries", "S", 1)], ["dim_episode", "bridge_person"]),
    ("measure_cards", [("02/01/2026", "1.5K", "$100", "$250")], ["fact_popularity", "dim_episode"]),
    ("label_positions", [("a",), ("b",)], ["fact_popularity", "bridge_person"]),
    ("titles_by_period", [("day", dt.date(2026, 1, 1), "Drama")], ["dim_episode", "bridge_person"]),
    ("series_runtime", [("a", None), ("b", 43)], ["fact_popularity", "bridge_person"]),
])
def test_reports_write_only_tables_that_they_read(spark, name, expected, unread):
    root = small_raw(spark)
    rows = getattr(catalog, name)(spark, root).collect()
    assert {tuple(r)[:len(expected[0])] for r in rows} >= set(expected)
    assert not set(unread) & set(model.built_model(spark, root).tables.built())


def test_matched_episodes_reach_their_dimension_without_being_stored_first(spark):
    root = small_raw(spark)
    assert {(r.content_id, r.series_runtime) for r in catalog.series_runtime(spark, root).collect()} == {("a", None), ("b", 43)}
    built = model.built_model(spark, root)
    folder = built.dim_episode.inputFiles()[0].split("/gold/")[0]
    assert path_exists(spark, table_path(f"{folder}/staging", "content_season"))
    assert not path_exists(spark, table_path(f"{folder}/staging", "content_episode"))
