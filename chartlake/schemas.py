"""Declared schemas for every raw input, fetched document, staging table and the fact.

Schemas are never inferred: inference fails on an all-null column and drifts
between runs. Document schemas list only the fields the jobs read, so the JSON
parser skips everything else.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs as landed.
CHART_PULLS = T.StructType([
    T.StructField("pull_id", T.LongType()),
    T.StructField("list_kind", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ID_LINKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("secondary_id", T.StringType()),
    T.StructField("looked_up_at", T.TimestampType()),
])

POPULARITY_PULLS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("secondary_id", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("loaded_at", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TITLE_DOCS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DETAIL_DOCS = T.StructType([
    T.StructField("secondary_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SEASON_DOCS = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Recorded answers of the web sources, one row per attempt at a key.
FETCH_RESPONSES = "key STRING, source STRING, attempt INT, http_status INT, body STRING"

RAW_TABLES = {
    "fetch_responses": FETCH_RESPONSES,
    "chart_pulls": CHART_PULLS,
    "id_links": ID_LINKS,
    "popularity_pulls": POPULARITY_PULLS,
    "title_docs": TITLE_DOCS,
    "detail_docs": DETAIL_DOCS,
    "season_docs": SEASON_DOCS,
}

# Fetched documents. Ratings are read as text and converted by safe_double, because
# the source sends numbers, numeric strings and "n/a" in the same field.
PRIMARY_DOC = (
    "primaryTitle STRING, originalTitle STRING, releaseDate STRING, trailer STRING, "
    "runtimeMinutes BIGINT, primaryImage STRING, averageRating STRING, numVotes BIGINT, "
    "genres ARRAY<STRING>, interests ARRAY<STRING>, "
    "directors ARRAY<STRUCT<id: STRING, fullName: STRING, url: STRING>>, "
    "`cast` ARRAY<STRUCT<id: STRING, fullName: STRING, url: STRING, primaryImage: STRING, "
    "job: STRING, characters: ARRAY<STRING>>>, "
    "episodes ARRAY<STRUCT<seasonNumber: BIGINT, episodeNumber: BIGINT, primaryTitle: STRING, "
    "originalTitle: STRING, runtimeMinutes: BIGINT, averageRating: STRING, numVotes: BIGINT>>"
)

SECONDARY_DOC = (
    "homepage STRING, overview STRING, original_language STRING, status STRING, tagline STRING, "
    "budget BIGINT, revenue BIGINT, popularity DOUBLE, "
    "production_companies ARRAY<STRUCT<id: BIGINT, name: STRING, logo_path: STRING>>, "
    "networks ARRAY<STRUCT<id: BIGINT, name: STRING, logo_path: STRING>>, "
    "created_by ARRAY<STRUCT<id: BIGINT, name: STRING>>, "
    "seasons ARRAY<STRUCT<season_number: BIGINT, air_date: STRING, episode_count: BIGINT, "
    "name: STRING, overview: STRING, poster_path: STRING>>"
)

SEASON_DOC = (
    "episodes ARRAY<STRUCT<episode_number: BIGINT, still_path: STRING, episode_type: STRING, "
    "air_date: STRING>>"
)

CHART_ENTRY = "id STRING, type STRING"

# Staging tables (the enrichment job's outputs).
CONTENT_DETAIL = (
    "content_id STRING, content_type STRING, primary_title STRING, original_title STRING, "
    "release_date STRING, trailer STRING, runtime_minutes BIGINT, content_poster STRING, "
    "average_rating DOUBLE, vote_count BIGINT, content_homepage STRING, overview STRING, "
    "original_language STRING, status STRING, tagline STRING, budget BIGINT, revenue BIGINT, "
    "created_at TIMESTAMP, updated_at TIMESTAMP"
)
CONTENT_PERSON = (
    "content_id STRING, person_id STRING, person_name STRING, person_homepage STRING, "
    "person_poster STRING, role_type STRING, character_names ARRAY<STRING>, order_no BIGINT"
)
CONTENT_PRODUCTION = "content_id STRING, company_id BIGINT, company_name STRING, company_poster STRING"
CONTENT_NETWORK = "content_id STRING, network_id BIGINT, network_poster STRING, network_name STRING"
CONTENT_GENRE = "content_id STRING, genre_name STRING"
CONTENT_INTEREST = "content_id STRING, interest_name STRING"
CONTENT_SEASON = (
    "content_id STRING, season_number BIGINT, air_date STRING, episode_count BIGINT, "
    "name STRING, overview STRING, poster_path STRING"
)
CONTENT_EPISODE = (
    "content_id STRING, season_number BIGINT, episode_number BIGINT, primary_title STRING, "
    "original_title STRING, runtime_minutes BIGINT, average_rating DOUBLE, vote_count BIGINT, "
    "still_path STRING, episode_type STRING, air_date STRING"
)
CONTENT_ERROR = "content_id STRING, error STRING"

STAGING = {
    "content_detail": CONTENT_DETAIL,
    "content_person": CONTENT_PERSON,
    "content_production": CONTENT_PRODUCTION,
    "content_network": CONTENT_NETWORK,
    "content_genre": CONTENT_GENRE,
    "content_interest": CONTENT_INTEREST,
    "content_season": CONTENT_SEASON,
    "content_episode": CONTENT_EPISODE,
    "content_error": CONTENT_ERROR,
}

# Gold tables.
DIM_SEASON = (
    "season_key STRING, content_id STRING, season_number BIGINT, air_date STRING, "
    "episode_count BIGINT, name STRING, overview STRING, poster_path STRING"
)
DIM_EPISODE = (
    "episode_key STRING, season_key STRING, content_id STRING, season_number BIGINT, "
    "episode_number BIGINT, primary_title STRING, original_title STRING, runtime_minutes BIGINT, "
    "average_rating DOUBLE, vote_count BIGINT, still_path STRING, episode_type STRING, air_date STRING"
)
DIM_PERSON = "person_id STRING, person_name STRING, person_homepage STRING, person_poster STRING"
DIM_GENRE = "genre_name STRING"
DIM_INTEREST = "interest_name STRING"
DIM_COMPANY = "company_id BIGINT, company_name STRING, company_poster STRING"
DIM_NETWORK = "network_id BIGINT, network_name STRING, network_poster STRING"
BRIDGE_GENRE = "content_id STRING, genre_name STRING"
BRIDGE_INTEREST = "content_id STRING, interest_name STRING"
BRIDGE_COMPANY = "content_id STRING, company_id BIGINT"
BRIDGE_NETWORK = "content_id STRING, network_id BIGINT"
BRIDGE_PERSON = (
    "content_id STRING, person_id STRING, role_type STRING, character_names ARRAY<STRING>, "
    "order_no BIGINT"
)

FACT = (
    "load_date DATE, content_id STRING, rank INT, popularity DECIMAL(10,2), rank_change INT, "
    "is_new_joiner BOOLEAN, is_leaver BOOLEAN"
)

# Titles as each past run would have stored them.
RUN_TITLES = (
    "run_date DATE, content_id STRING, content_type STRING, primary_title STRING, release_date STRING, runtime_minutes BIGINT, "
    "average_rating DOUBLE, vote_count BIGINT, status STRING, budget BIGINT, revenue BIGINT"
)

FACT_COLUMNS = ["load_date", "content_id", "rank", "popularity", "rank_change", "is_new_joiner", "is_leaver"]

GOLD = {
    "dim_content": CONTENT_DETAIL,
    "dim_person": DIM_PERSON,
    "dim_genre": DIM_GENRE,
    "dim_episode": DIM_EPISODE,
    "dim_season": DIM_SEASON,
    "dim_company": DIM_COMPANY,
    "dim_interest": DIM_INTEREST,
    "dim_network": DIM_NETWORK,
    "bridge_genre": BRIDGE_GENRE,
    "bridge_person": BRIDGE_PERSON,
    "bridge_company": BRIDGE_COMPANY,
    "bridge_interest": BRIDGE_INTEREST,
    "bridge_network": BRIDGE_NETWORK,
}


def column_names(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string, without needing a Spark session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            part = ddl[start:i].strip()
            if part:
                names.append(part.split()[0].strip("`"))
            start = i + 1
    return names
