"""Versions of a title's changing facts across its re-fetched documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import safe_double
from chartlake.operators.asof import as_of
from chartlake.operators.popularity import loaded_time, mark_landing
from chartlake.sources.payloads import payload_status

#: The facts that are followed; a change of any of them begins a version.
TRACKED = ["primary_title", "release_date", "runtime_minutes", "average_rating", "vote_count"]


def read_documents(fetches: DataFrame) -> DataFrame:
    """``content_id, fetched_at`` and the parsed document ``p`` of every answered, readable fetch.

    Fetches of one title at one time are one fetch, that with the greatest body.
    """
    read = fetches.filter((F.col("http_status") == 200) & (payload_status("body") == "ok"))
    once = read.groupBy("id", "fetched_at").agg(F.max("body").alias("body"))
    return once.select(F.col("id").alias("content_id"), "fetched_at", F.from_json("body", schemas.PRIMARY_DOC).alias("p"))


def title_history(fetches: DataFrame) -> DataFrame:
    """One row per version of a title, with the time it was valid and the fetches it covers.

    Only answered, readable documents count. Fetches of one title at one time are one
    fetch, that with the greatest body. A value that changes and returns makes a new
    version; the last version of a title has no end.
    """
    facts = read_documents(fetches).select(
        "content_id", "fetched_at",
        F.struct(
            F.col("p.primaryTitle").alias("primary_title"), F.col("p.releaseDate").alias("release_date"),
            F.col("p.runtimeMinutes").alias("runtime_minutes"), safe_double("p.averageRating").alias("average_rating"),
            F.col("p.numVotes").alias("vote_count"),
        ).alias("facts"),
    )
    in_time = Window.partitionBy("content_id").orderBy("fetched_at")
    begins = F.lag("fetched_at").over(in_time).isNull() | ~F.lag("facts").over(in_time).eqNullSafe(F.col("facts"))
    numbered = facts.withColumn("_begins", begins).withColumn("_version", F.sum(F.col("_begins").cast("int")).over(in_time))
    versions = numbered.groupBy("content_id", "_version").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("fetch_count"), F.first("facts").alias("facts")
    )
    following = F.lead("valid_from").over(Window.partitionBy("content_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", following).select(
        "content_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "fetch_count",
        *[F.col(f"facts.{name}").alias(name) for name in TRACKED],
    )


def votes_with_popularity(fetches: DataFrame, pulls: DataFrame) -> DataFrame:
    """Votes and rating of every fetched title document beside the title's popularity at that moment.

    ``read_at`` and ``popularity`` are those of the last reading at or before the fetch, null
    without one. Readings without a popularity are passed over.
    """
    votes = read_documents(fetches).select(
        "content_id", "fetched_at", F.col("p.numVotes").alias("vote_count"), safe_double("p.averageRating").alias("average_rating")
    )
    readings = mark_landing(pulls).filter("reason IS NULL AND popularity IS NOT NULL").select(
        F.col("id").alias("content_id"), loaded_time("loaded_at").alias("read_at"), "popularity"
    )
    return as_of(votes, readings, "content_id", "fetched_at", "read_at", ["popularity"])


def _known_documents(fetches: DataFrame, key: str, fields: dict[str, F.Column], schema: str) -> DataFrame:
    """``_id, _at``, whether the document is readable and its ``fields``, for every answered fetch of a key and time."""
    once = fetches.filter("http_status = 200").groupBy(F.col(key).alias("_id"), F.col("fetched_at").alias("_at")).agg(F.max("body").alias("body"))
    ok = payload_status("body") == "ok"
    return once.select("_id", "_at", ok.alias("_ok"), F.when(ok, F.from_json("body", schema)).alias("d")).select(
        "_id", "_at", "_ok", *[value.alias(name) for name, value in fields.items()]
    )


def titles_of_runs(listed: DataFrame, title_docs: DataFrame, detail_docs: DataFrame) -> DataFrame:
    """The titles of every past run as it would have stored them: only documents fetched by the end of its day count.

    ``listed`` holds the runs' titles (``chart_date, id, type, secondary_id``). As in a run, the latest answered
    fetch decides; a title without a readable primary document is left out, and one without a readable secondary
    document has none of its fields.
    """
    valid = listed.filter("id <> '' AND type <> '' AND secondary_id <> ''").select(
        F.col("chart_date").alias("run_date"), F.col("id").alias("content_id"), F.col("type").alias("content_type"), "secondary_id",
        F.expr("CAST(chart_date + 1 AS TIMESTAMP) - INTERVAL 1 MICROSECOND").alias("_end"),
    )
    primary = {
        "primary_title": F.col("d.primaryTitle"), "release_date": F.col("d.releaseDate"), "runtime_minutes": F.col("d.runtimeMinutes"),
        "average_rating": safe_double("d.averageRating"), "vote_count": F.col("d.numVotes"),
    }
    secondary = {name: F.col(f"d.{name}") for name in ("status", "budget", "revenue")}
    with_title = as_of(valid, _known_documents(title_docs, "id", primary, schemas.PRIMARY_DOC).withColumnRenamed("_id", "content_id"),
                       "content_id", "_end", "_at", ["_ok", *primary]).filter("_ok").drop("_ok", "_at")
    details = _known_documents(detail_docs, "secondary_id", secondary, schemas.SECONDARY_DOC).withColumnRenamed("_id", "secondary_id")
    return as_of(with_title, details, "secondary_id", "_end", "_at", ["_ok", *secondary]).select("run_date", "content_id", "content_type", *primary, *secondary)


# Reference SQL (DuckDB) for votes beside popularity, used by the tests.
VOTES_WITH_POPULARITY_SQL = """
WITH v AS (
    SELECT id, fetched_at, max(body) AS body FROM title_docs
    WHERE http_status = 200 AND json_valid(body) AND body <> '{}' GROUP BY 1, 2
),
r AS (
    SELECT id, TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ) AS read_at,
           max(CAST(CAST(CAST(popularity AS VARCHAR) AS DECIMAL(18,3)) AS DECIMAL(10,2))) AS popularity
    FROM popularity_pulls
    WHERE id <> '' AND popularity IS NOT NULL AND TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ) IS NOT NULL
    GROUP BY 1, 2
)
SELECT v.id AS content_id, v.fetched_at, CAST(json_extract_string(v.body, '$.numVotes') AS BIGINT) AS vote_count,
       TRY_CAST(trim(json_extract_string(v.body, '$.averageRating')) AS DOUBLE) AS average_rating, r.read_at, r.popularity
FROM v ASOF LEFT JOIN r ON v.id = r.id AND v.fetched_at >= r.read_at
"""


def titles_of_runs_sql(listed_sql: str) -> str:
    """Reference SQL (DuckDB) for the titles of past runs over that of the runs' listed titles, used by the tests."""
    def known(table: str, key: str) -> str:
        return (f"(SELECT max_by(struct_pack(b := d.b), d.fetched_at).b FROM (SELECT {key} AS k, fetched_at, max(body) AS b FROM {table} "
                "WHERE http_status = 200 GROUP BY 1, 2) d WHERE d.k = l.{0} AND timezone('UTC', d.fetched_at) < l.chart_date + 1)")

    readable = "json_valid({0}) AND {0} <> '{{}}'"
    return f"""
WITH l AS (SELECT * FROM ({listed_sql}) x WHERE id <> '' AND type <> '' AND secondary_id <> ''),
j AS (SELECT l.*, {known('title_docs', 'id').format('id')} AS p, {known('detail_docs', 'secondary_id').format('secondary_id')} AS found FROM l),
k AS (SELECT *, CASE WHEN {readable.format('found')} THEN found END AS s FROM j WHERE {readable.format('p')})
SELECT chart_date AS run_date, id AS content_id, type AS content_type, json_extract_string(p, '$.primaryTitle') AS primary_title,
       json_extract_string(p, '$.releaseDate') AS release_date, CAST(json_extract_string(p, '$.runtimeMinutes') AS BIGINT) AS runtime_minutes,
       TRY_CAST(trim(json_extract_string(p, '$.averageRating')) AS DOUBLE) AS average_rating,
       CAST(json_extract_string(p, '$.numVotes') AS BIGINT) AS vote_count, json_extract_string(s, '$.status') AS status,
       CAST(json_extract_string(s, '$.budget') AS BIGINT) AS budget, CAST(json_extract_string(s, '$.revenue') AS BIGINT) AS revenue
FROM k
"""
