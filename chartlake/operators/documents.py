"""Shredding fetched documents into the staging tables of the enrichment job.

The input of every extractor is ``docs``: one row per enriched title (a valid content
id whose current primary document is ``ok``) with both documents parsed once against
their declared schemas: ``content_id, content_type, secondary_id, p`` (primary) and
``s`` (secondary, null when absent or not ``ok``). A JSON null or missing array
counts as empty, so no title fails part way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import safe_double
from chartlake.functions.columns import DEFAULT_IMAGE_BASE, image_url

PERSON_COLUMNS = [
    "content_id", "person_id", "person_name", "person_homepage", "person_poster",
    "role_type", "character_names", "order_no",
]


def _null(type_name: str) -> F.Column:
    return F.lit(None).cast(type_name)


def _items(c: str) -> F.Column:
    """An array field, empty when null or missing."""
    return F.coalesce(F.col(c), F.array())


def parsed_documents(current: DataFrame, schema: str) -> DataFrame:
    """``key, status, doc`` of current documents; those that are ``ok`` parsed once."""
    return current.select("key", "status", F.when(F.col("status") == "ok", F.from_json("body", schema)).alias("doc"))


def titles_with(validated: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Every valid title with the status and the ``doc`` of its documents, as ``p`` and ``s``.

    ``validated`` is ``validate_ids`` output, the others have ``key, status, doc``. A reader of stored
    ``parsed_documents`` moves only the fields that it uses. The smaller secondary documents are
    joined first, so that primary ones move once at most.
    """
    valid = validated.filter("is_valid").select("content_id", F.col("type").alias("content_type"), "secondary_id")
    primary = primary.select(F.col("key").alias("content_id"), F.col("status").alias("p_status"), F.col("doc").alias("p"))
    secondary = secondary.select(F.col("key").alias("secondary_id"), F.col("status").alias("s_status"), F.col("doc").alias("s"))
    docs = valid.join(secondary, "secondary_id", "left").join(primary, "content_id", "left")
    return docs.select("content_id", "content_type", "secondary_id", "p_status", "s_status", "p", "s")


def title_documents(validated: DataFrame, primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """``titles_with`` documents from ``current_of_source``; only those of the given titles are parsed."""
    titles = titles_with(validated, primary.withColumnRenamed("body", "doc"), secondary.withColumnRenamed("body", "doc"))
    return titles.withColumns({
        "p": F.when(F.col("p_status") == "ok", F.from_json("p", schemas.PRIMARY_DOC)),
        "s": F.when(F.col("s_status") == "ok", F.from_json("s", schemas.SECONDARY_DOC)),
    })


def enriched_docs(titles: DataFrame) -> DataFrame:
    """The titles of ``title_documents`` whose current primary document is ``ok``."""
    return titles.filter(F.col("p_status") == "ok").select("content_id", "content_type", "secondary_id", "p", "s")


def content_detail(docs: DataFrame, run_ts) -> DataFrame:
    """The 19-column title row: primary fields, secondary fields (null when absent), run time."""
    ts = F.lit(run_ts).cast("timestamp")
    return docs.select(
        "content_id",
        "content_type",
        F.col("p.primaryTitle").alias("primary_title"),
        F.col("p.originalTitle").alias("original_title"),
        F.col("p.releaseDate").alias("release_date"),
        F.col("p.trailer").alias("trailer"),
        F.col("p.runtimeMinutes").alias("runtime_minutes"),
        F.col("p.primaryImage").alias("content_poster"),
        safe_double("p.averageRating").alias("average_rating"),
        F.col("p.numVotes").alias("vote_count"),
        F.col("s.homepage").alias("content_homepage"),
        F.col("s.overview").alias("overview"),
        F.col("s.original_language").alias("original_language"),
        F.col("s.status").alias("status"),
        F.col("s.tagline").alias("tagline"),
        F.col("s.budget").alias("budget"),
        F.col("s.revenue").alias("revenue"),
        ts.alias("created_at"),
        ts.alias("updated_at"),
    )


def extract_companies(docs: DataFrame, image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """One row per secondary ``production_companies`` item, repeats kept."""
    items = docs.select("content_id", F.explode(_items("s.production_companies")).alias("c"))
    return items.select(
        "content_id",
        F.col("c.id").alias("company_id"),
        F.col("c.name").alias("company_name"),
        image_url(F.col("c.logo_path"), image_base).alias("company_poster"),
    )


def extract_networks(docs: DataFrame, image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """One row per secondary ``networks`` item, repeats kept."""
    items = docs.select("content_id", F.explode(_items("s.networks")).alias("n"))
    return items.select(
        "content_id",
        F.col("n.id").alias("network_id"),
        image_url(F.col("n.logo_path"), image_base).alias("network_poster"),
        F.col("n.name").alias("network_name"),
    )


def extract_genres(docs: DataFrame) -> DataFrame:
    """One row per primary genre name, exactly as given."""
    return docs.select("content_id", F.explode(_items("p.genres")).alias("genre_name"))


def extract_interests(docs: DataFrame) -> DataFrame:
    """One row per primary interest (sub-genre) name, exactly as given."""
    return docs.select("content_id", F.explode(_items("p.interests")).alias("interest_name"))


def extract_directors(docs: DataFrame) -> DataFrame:
    """A credit per primary director: role ``director``; poster, characters and order null."""
    items = docs.select("content_id", F.explode(_items("p.directors")).alias("d"))
    return items.select(
        "content_id",
        F.col("d.id").alias("person_id"),
        F.col("d.fullName").alias("person_name"),
        F.col("d.url").alias("person_homepage"),
        _null("string").alias("person_poster"),
        F.lit("director").alias("role_type"),
        _null("array<string>").alias("character_names"),
        _null("bigint").alias("order_no"),
    )


def extract_cast(docs: DataFrame) -> DataFrame:
    """A credit per primary cast item: job as role, characters (empty when null), 1-based order."""
    items = docs.select("content_id", F.posexplode(_items("p.cast")).alias("pos", "c"))
    return items.select(
        "content_id",
        F.col("c.id").alias("person_id"),
        F.col("c.fullName").alias("person_name"),
        F.col("c.url").alias("person_homepage"),
        F.col("c.primaryImage").alias("person_poster"),
        F.col("c.job").alias("role_type"),
        F.coalesce(F.col("c.characters"), F.array().cast("array<string>")).alias("character_names"),
        (F.col("pos") + 1).cast("bigint").alias("order_no"),
    )


def extract_creators(docs: DataFrame) -> DataFrame:
    """A credit per secondary ``created_by`` item: role ``creator``, 1-based order."""
    items = docs.select("content_id", F.posexplode(_items("s.created_by")).alias("pos", "c"))
    return items.select(
        "content_id",
        F.col("c.id").cast("string").alias("person_id"),
        F.col("c.name").alias("person_name"),
        _null("string").alias("person_homepage"),
        _null("string").alias("person_poster"),
        F.lit("creator").alias("role_type"),
        _null("array<string>").alias("character_names"),
        (F.col("pos") + 1).cast("bigint").alias("order_no"),
    )


def union_credits(directors: DataFrame, cast: DataFrame, creators: DataFrame) -> DataFrame:
    """Directors, cast and creators in one eight-column table, repeats kept."""
    return (
        directors.select(*PERSON_COLUMNS)
        .unionByName(cast.select(*PERSON_COLUMNS))
        .unionByName(creators.select(*PERSON_COLUMNS))
    )


def extract_seasons(docs: DataFrame, image_base: str = DEFAULT_IMAGE_BASE, season_types=("tvSeries",)) -> DataFrame:
    """One row per secondary season item for titles of the given types (exact match).

    Season 0 (specials) is kept. The secondary id is carried along so episodes can
    find their season documents.
    """
    series = docs.filter(F.col("content_type").isin(list(season_types)))
    items = series.select("content_id", "secondary_id", F.explode(_items("s.seasons")).alias("x"))
    return items.select(
        "content_id",
        "secondary_id",
        F.col("x.season_number").alias("season_number"),
        F.col("x.air_date").alias("air_date"),
        F.col("x.episode_count").alias("episode_count"),
        F.col("x.name").alias("name"),
        F.col("x.overview").alias("overview"),
        image_url(F.col("x.poster_path"), image_base).alias("poster_path"),
    )


def season_doc_key(secondary_id, season_number) -> F.Column:
    """``{secondary_id}/season/{n}``, the key of a season document."""
    return F.concat(F.col(secondary_id), F.lit("/season/"), F.col(season_number).cast("string"))


def extract_episodes(seasons: DataFrame, current: DataFrame, image_base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """One row per episode item of each season's current ``ok`` season document."""
    season_docs = current.filter((F.col("source") == "season") & (F.col("status") == "ok")).select(
        F.col("key").alias("doc_key"), F.from_json("body", schemas.SEASON_DOC).alias("d")
    )
    keyed = seasons.select("content_id", "season_number", season_doc_key("secondary_id", "season_number").alias("doc_key"))
    items = keyed.join(season_docs, "doc_key").select(
        "content_id", "season_number", F.explode(_items("d.episodes")).alias("e")
    )
    return items.select(
        "content_id",
        "season_number",
        F.col("e.episode_number").alias("episode_number"),
        image_url(F.col("e.still_path"), image_base).alias("still_path"),
        F.col("e.episode_type").alias("episode_type"),
        F.col("e.air_date").alias("air_date"),
    )


def match_episodes(episodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Complete each season-document episode from its first matching primary episode (array order).

    Seasons and numbers match with null equal to null. Primary episodes without a
    season-document episode are dropped, so ``docs`` may hold more titles; no match leaves
    the primary fields null. Both lists are dealt out together by title, season and number, and the result stays
    dealt out so, which spares the episode dimension a shuffle.
    """
    keys = ["content_id", "season_number", "episode_number"]
    fields = ["still_path", "episode_type", "air_date"]
    found = ["primaryTitle", "originalTitle", "runtimeMinutes", "averageRating", "numVotes"]
    listed = docs.select("content_id", F.posexplode(_items("p.episodes")).alias("pos", "e")).select(
        "content_id",
        F.col("e.seasonNumber").alias("season_number"),
        F.col("e.episodeNumber").alias("episode_number"),
        F.struct("pos", *[f"e.{name}" for name in found]).alias("m"),
    )
    both = episodes.select(*keys, F.struct(*fields).alias("d")).unionByName(listed, allowMissingColumns=True)
    first = both.withColumn("m", F.min("m").over(Window.partitionBy(*keys))).filter("d IS NOT NULL")
    return first.select(
        *keys,
        F.col("m.primaryTitle").alias("primary_title"),
        F.col("m.originalTitle").alias("original_title"),
        F.col("m.runtimeMinutes").alias("runtime_minutes"),
        safe_double("m.averageRating").alias("average_rating"),
        F.col("m.numVotes").alias("vote_count"),
        *[F.col(f"d.{name}").alias(name) for name in fields],
    )


def enrichment_errors(validated: DataFrame, titles: DataFrame) -> DataFrame:
    """The error table: ``(content_id, error)`` pairs, distinct. ``titles`` is ``title_documents`` output.

    Rejected ids give ``missing_required_fields``. For valid titles, a failed, empty
    or missing primary document gives ``primary_empty`` and a malformed primary or
    secondary document gives ``malformed_payload``.
    """
    rejects = validated.filter(~F.col("is_valid")).select("content_id", F.lit("missing_required_fields").alias("error"))
    primary_error = (
        F.when(F.col("p_status").isNull() | F.col("p_status").isin("failed", "empty"), F.lit("primary_empty"))
        .when(F.col("p_status") == "malformed", F.lit("malformed_payload"))
    )
    secondary_error = F.when(F.col("s_status") == "malformed", F.lit("malformed_payload"))
    errs = titles.select(
        "content_id", F.explode(F.array_compact(F.array(primary_error, secondary_error))).alias("error")
    )
    return rejects.unionByName(errs).distinct()


# Reference SQL (DuckDB, raw tables registered as views) for the enrichment staging
# tables, used by the tests. ``{validated}`` and ``{current}`` are filled with the
# reference SQL of ``validate_ids`` and ``current_payloads``.
ENRICHED_DOCS_SQL = """
SELECT v.content_id, v.type AS content_type, v.secondary_id, p.body AS p, s.body AS s,
       (SELECT max(fetched_at) FROM ({current}) c) AS run_ts
FROM ({validated}) v
JOIN ({current}) p ON p.source = 'primary' AND p.status = 'ok' AND p.key = v.content_id
LEFT JOIN ({current}) s ON s.source = 'secondary' AND s.status = 'ok' AND s.key = v.secondary_id
WHERE v.is_valid
"""

CONTENT_DETAIL_SQL = """
SELECT content_id, content_type,
       json_extract_string(p, '$.primaryTitle') AS primary_title,
       json_extract_string(p, '$.originalTitle') AS original_title,
       json_extract_string(p, '$.releaseDate') AS release_date,
       json_extract_string(p, '$.trailer') AS trailer,
       CAST(json_extract_string(p, '$.runtimeMinutes') AS BIGINT) AS runtime_minutes,
       json_extract_string(p, '$.primaryImage') AS content_poster,
       TRY_CAST(trim(json_extract_string(p, '$.averageRating')) AS DOUBLE) AS average_rating,
       CAST(json_extract_string(p, '$.numVotes') AS BIGINT) AS vote_count,
       json_extract_string(s, '$.homepage') AS content_homepage,
       json_extract_string(s, '$.overview') AS overview,
       json_extract_string(s, '$.original_language') AS original_language,
       json_extract_string(s, '$.status') AS status,
       json_extract_string(s, '$.tagline') AS tagline,
       CAST(json_extract_string(s, '$.budget') AS BIGINT) AS budget,
       CAST(json_extract_string(s, '$.revenue') AS BIGINT) AS revenue,
       run_ts AS created_at, run_ts AS updated_at
FROM ({docs}) d
"""

_IMAGE = "CASE WHEN nullif({x}, '') IS NOT NULL THEN '{base}' || {x} END"

EXTRACT_COMPANIES_SQL = """
SELECT content_id, CAST(json_extract_string(c, '$.id') AS BIGINT) AS company_id,
       json_extract_string(c, '$.name') AS company_name, {logo} AS company_poster
FROM (SELECT content_id, unnest(json_extract(s, '$.production_companies[*]')) AS c FROM ({docs}) d WHERE s IS NOT NULL) x
"""

EXTRACT_NETWORKS_SQL = """
SELECT content_id, CAST(json_extract_string(n, '$.id') AS BIGINT) AS network_id, {logo} AS network_poster,
       json_extract_string(n, '$.name') AS network_name
FROM (SELECT content_id, unnest(json_extract(s, '$.networks[*]')) AS n FROM ({docs}) d WHERE s IS NOT NULL) x
"""

EXTRACT_GENRES_SQL = """
SELECT content_id, unnest(json_extract_string(p, '$.genres[*]')) AS genre_name FROM ({docs}) d
"""

EXTRACT_INTERESTS_SQL = """
SELECT content_id, unnest(json_extract_string(p, '$.interests[*]')) AS interest_name FROM ({docs}) d
"""

EXTRACT_DIRECTORS_SQL = """
SELECT content_id, json_extract_string(x, '$.id') AS person_id, json_extract_string(x, '$.fullName') AS person_name,
       json_extract_string(x, '$.url') AS person_homepage, CAST(NULL AS VARCHAR) AS person_poster,
       'director' AS role_type, CAST(NULL AS VARCHAR[]) AS character_names, CAST(NULL AS BIGINT) AS order_no
FROM (SELECT content_id, unnest(json_extract(p, '$.directors[*]')) AS x FROM ({docs}) d) y
"""

EXTRACT_CAST_SQL = """
SELECT content_id, json_extract_string(x, '$.id') AS person_id, json_extract_string(x, '$.fullName') AS person_name,
       json_extract_string(x, '$.url') AS person_homepage, json_extract_string(x, '$.primaryImage') AS person_poster,
       json_extract_string(x, '$.job') AS role_type, json_extract_string(x, '$.characters[*]') AS character_names,
       CAST(i AS BIGINT) AS order_no
FROM (SELECT content_id, unnest(json_extract(p, '$.cast[*]')) AS x,
             generate_subscripts(json_extract(p, '$.cast[*]'), 1) AS i FROM ({docs}) d) y
"""

EXTRACT_CREATORS_SQL = """
SELECT content_id, json_extract_string(x, '$.id') AS person_id, json_extract_string(x, '$.name') AS person_name,
       CAST(NULL AS VARCHAR) AS person_homepage, CAST(NULL AS VARCHAR) AS person_poster,
       'creator' AS role_type, CAST(NULL AS VARCHAR[]) AS character_names, CAST(i AS BIGINT) AS order_no
FROM (SELECT content_id, unnest(json_extract(s, '$.created_by[*]')) AS x,
             generate_subscripts(json_extract(s, '$.created_by[*]'), 1) AS i FROM ({docs}) d WHERE s IS NOT NULL) y
"""

SEASON_ROWS_SQL = """
SELECT content_id, secondary_id, CAST(json_extract_string(x, '$.season_number') AS BIGINT) AS season_number,
       json_extract_string(x, '$.air_date') AS air_date,
       CAST(json_extract_string(x, '$.episode_count') AS BIGINT) AS episode_count,
       json_extract_string(x, '$.name') AS name, json_extract_string(x, '$.overview') AS overview,
       {poster} AS poster_path
FROM (SELECT content_id, secondary_id, unnest(json_extract(s, '$.seasons[*]')) AS x
      FROM ({docs}) d WHERE s IS NOT NULL AND content_type = 'tvSeries') y
"""

EXTRACT_EPISODES_SQL = """
SELECT content_id, season_number, CAST(json_extract_string(e, '$.episode_number') AS BIGINT) AS episode_number,
       {still} AS still_path, json_extract_string(e, '$.episode_type') AS episode_type,
       json_extract_string(e, '$.air_date') AS air_date
FROM (
    SELECT sr.content_id, sr.season_number, unnest(json_extract(c.body, '$.episodes[*]')) AS e
    FROM ({seasons}) sr
    JOIN ({current}) c ON c.source = 'season' AND c.status = 'ok'
         AND c.key = sr.secondary_id || '/season/' || CAST(sr.season_number AS VARCHAR)
) y
"""

MATCH_EPISODES_SQL = """
WITH prim AS (
    SELECT content_id, CAST(json_extract_string(e, '$.seasonNumber') AS BIGINT) AS sn,
           CAST(json_extract_string(e, '$.episodeNumber') AS BIGINT) AS en, i, e
    FROM (SELECT content_id, unnest(json_extract(p, '$.episodes[*]')) AS e,
                 generate_subscripts(json_extract(p, '$.episodes[*]'), 1) AS i FROM ({docs}) d) y
),
first_prim AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY content_id, sn, en ORDER BY i) AS rn FROM prim) WHERE rn = 1
)
SELECT ep.content_id, ep.season_number, ep.episode_number,
       json_extract_string(f.e, '$.primaryTitle') AS primary_title,
       json_extract_string(f.e, '$.originalTitle') AS original_title,
       CAST(json_extract_string(f.e, '$.runtimeMinutes') AS BIGINT) AS runtime_minutes,
       TRY_CAST(trim(json_extract_string(f.e, '$.averageRating')) AS DOUBLE) AS average_rating,
       CAST(json_extract_string(f.e, '$.numVotes') AS BIGINT) AS vote_count,
       ep.still_path, ep.episode_type, ep.air_date
FROM ({episodes}) ep
LEFT JOIN first_prim f ON f.content_id = ep.content_id
     AND f.sn IS NOT DISTINCT FROM ep.season_number AND f.en IS NOT DISTINCT FROM ep.episode_number
"""

ENRICHMENT_ERRORS_SQL = """
WITH v AS ({validated}), cur AS ({current}),
errs AS (
    SELECT content_id, 'missing_required_fields' AS error FROM v WHERE NOT is_valid
    UNION ALL
    SELECT v.content_id, CASE WHEN p.status IS NULL OR p.status IN ('failed', 'empty') THEN 'primary_empty'
                              WHEN p.status = 'malformed' THEN 'malformed_payload' END
    FROM v LEFT JOIN cur p ON p.source = 'primary' AND p.key = v.content_id WHERE v.is_valid
    UNION ALL
    SELECT v.content_id, 'malformed_payload'
    FROM v JOIN cur s ON s.source = 'secondary' AND s.key = v.secondary_id WHERE v.is_valid AND s.status = 'malformed'
)
SELECT DISTINCT content_id, error FROM errs WHERE error IS NOT NULL
"""


def staging_sql(validated_sql: str, current_sql: str, image_base: str = DEFAULT_IMAGE_BASE) -> dict[str, str]:
    """Reference SQL of every staging table, composed from the id and payload SQL."""
    docs = ENRICHED_DOCS_SQL.format(validated=validated_sql, current=current_sql)

    def image(x: str) -> str:
        return _IMAGE.format(x=x, base=image_base)

    seasons = SEASON_ROWS_SQL.format(docs=docs, poster=image("json_extract_string(x, '$.poster_path')"))
    episodes = EXTRACT_EPISODES_SQL.format(
        seasons=seasons, current=current_sql, still=image("json_extract_string(e, '$.still_path')")
    )
    directors = EXTRACT_DIRECTORS_SQL.format(docs=docs)
    cast = EXTRACT_CAST_SQL.format(docs=docs)
    creators = EXTRACT_CREATORS_SQL.format(docs=docs)
    return {
        "docs": docs,
        "content_detail": CONTENT_DETAIL_SQL.format(docs=docs),
        "extract_companies": EXTRACT_COMPANIES_SQL.format(docs=docs, logo=image("json_extract_string(c, '$.logo_path')")),
        "extract_networks": EXTRACT_NETWORKS_SQL.format(docs=docs, logo=image("json_extract_string(n, '$.logo_path')")),
        "extract_genres": EXTRACT_GENRES_SQL.format(docs=docs),
        "extract_interests": EXTRACT_INTERESTS_SQL.format(docs=docs),
        "extract_directors": directors,
        "extract_cast": cast,
        "extract_creators": creators,
        "extract_seasons": f"SELECT * EXCLUDE (secondary_id) FROM ({seasons}) s",
        "extract_episodes": episodes,
        "match_episodes": MATCH_EPISODES_SQL.format(docs=docs, episodes=episodes),
        "union_credits": f"{directors} UNION ALL {cast} UNION ALL {creators}",
        "enrichment_errors": ENRICHMENT_ERRORS_SQL.format(validated=validated_sql, current=current_sql),
    }
