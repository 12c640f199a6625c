"""Choosing the current fetched document per key from re-fetched payload tables.

Documents are fetched again every few weeks, failed fetches are retried seconds
later and some fetches are stored twice. The current document of a key is its
latest status-200 fetch. Selection is a plain aggregation with a map-side partial
phase, so a key fetched many times never piles up in one task. Bodies of earlier
fetches are left out before it, so that they are neither sorted nor shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.key_bitmap import key_bitmaps, with_may_match

SOURCES = {"primary": ("title_docs", "id"), "secondary": ("detail_docs", "secondary_id"), "season": ("season_docs", "doc_key")}


def payload_status(body) -> F.Column:
    """``empty`` for ``{}``, ``malformed`` when not valid JSON, else ``ok``.

    The body is read as the only element of an array, because a parser may stop at the
    end of a first value and overlook what follows, and as the only field of an object,
    because a bracket in it could close that array. No other text passes both.
    """
    b = F.col(body) if isinstance(body, str) else body
    values = F.try_parse_json(F.concat(F.lit("["), b, F.lit("]"))).cast("array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), b, F.lit("}")))
    valid = F.coalesce(F.size(values) == 1, F.lit(False)) & field.isNotNull()
    return (
        F.when(~valid, F.lit("malformed"))
        .when(F.size(F.json_object_keys(b)) == 0, F.lit("empty")).otherwise(F.lit("ok"))
    )


def tag_payloads(df: DataFrame, source: str, key_col: str) -> DataFrame:
    """A fetch table as ``source, key, fetched_at, http_status, body``."""
    return df.select(
        F.lit(source).alias("source"), F.col(key_col).alias("key"), "fetched_at", "http_status", "body"
    )


def current_payloads(fetches: DataFrame) -> DataFrame:
    """One row per ``(source, key)``: the latest status-200 fetch, its status and attempts.

    A key without a status-200 fetch gets ``failed`` with null ``fetched_at`` and body.
    """
    return _latest_of(fetches, F.col("source"), "source", "key")


def current_of_source(fetches: DataFrame, source: str) -> DataFrame:
    """``current_payloads`` of one source's fetches.

    They are dealt out by key alone, so that a join by the key need not move the documents again.
    """
    return _latest_of(fetches, F.lit(source).alias("source"), "key")


def without_outdated_bodies(fetches: DataFrame, *keys: str) -> DataFrame:
    """The fetches with only those bodies that can be current; the latest status-200 fetch of a key keeps its own.

    The latest times are found without reading any body. A few outdated bodies may stay.
    """
    fetch = F.struct(*keys, "fetched_at").alias("_fetch")
    latest = fetches.filter("http_status = 200").groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
    marked = with_may_match(fetches.select("*", fetch), "_fetch", key_bitmaps(latest.select(fetch), "_fetch"))
    return marked.withColumn("body", F.when(F.col("may_match") & (F.col("http_status") == 200), F.col("body"))).select(*fetches.columns)


def documents_in_place(fetches: DataFrame) -> DataFrame:
    """``key, status, body`` of the latest status-200 fetch of each of one source's keys.

    Most bodies stay in the task that reads them: a fetch whose bit isn't among those of the earlier and the
    repeated ones is the current one for certain. Only the few others are grouped by their key to decide.
    """
    fetched = fetches.filter("http_status = 200").select("key", "fetched_at", "body", F.struct("key", "fetched_at").alias("_fetch"))
    times = fetched.groupBy("key", "fetched_at").agg(F.count(F.lit(1)).alias("_times")).withColumn(
        "_latest", F.max("fetched_at").over(Window.partitionBy("key"))
    ).withColumn("_is_latest", F.col("fetched_at").eqNullSafe(F.col("_latest")))
    latest = times.filter("_is_latest")
    unclear = times.filter("NOT _is_latest OR _times > 1").select(F.struct("key", "fetched_at").alias("_fetch"))
    marked = with_may_match(fetched, "_fetch", key_bitmaps(unclear, "_fetch"))
    rest = marked.filter("may_match").drop("may_match")
    rest = with_may_match(rest, "_fetch", key_bitmaps(latest.select(F.struct("key", "fetched_at").alias("_fetch")), "_fetch")).filter("may_match")
    rest = rest.groupBy("key").agg(F.max(F.struct("fetched_at", "body")).alias("_cur"))
    current = latest.select(F.col("key").alias("_key"), "_latest")
    decided = rest.join(current, F.col("key").eqNullSafe(F.col("_key")) & F.col("_cur.fetched_at").eqNullSafe(F.col("_latest")), "left_semi")
    picked = marked.filter("NOT may_match").select("key", "body").unionByName(decided.select("key", "_cur.body"))
    return picked.select("key", payload_status("body").alias("status"), "body")


def _latest_of(fetches: DataFrame, source: F.Column, *keys: str) -> DataFrame:
    ok = F.when(F.col("http_status") == 200, F.struct("fetched_at", "body"))
    picked = without_outdated_bodies(fetches, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(ok).alias("_cur"),
    )
    return picked.select(
        source,
        "key",
        F.col("_cur.fetched_at").alias("fetched_at"),
        F.when(F.col("_cur").isNull(), F.lit("failed")).otherwise(payload_status(F.col("_cur.body"))).alias("status"),
        "attempts",
        F.col("_cur.body").alias("body"),
    )


# Reference SQL (DuckDB) for choosing current documents, used by the tests.
CURRENT_PAYLOADS_SQL = """
WITH f AS (
    SELECT 'primary' AS source, id AS key, fetched_at, http_status, body FROM title_docs
    UNION ALL SELECT 'secondary', secondary_id, fetched_at, http_status, body FROM detail_docs
    UNION ALL SELECT 'season', doc_key, fetched_at, http_status, body FROM season_docs
),
g AS (SELECT source, key, count(*) AS attempts FROM f GROUP BY 1, 2),
ok AS (
    SELECT * FROM (
        SELECT source, key, fetched_at, body,
               row_number() OVER (PARTITION BY source, key ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
        FROM f WHERE http_status = 200
    ) WHERE rn = 1
)
SELECT g.source, g.key, ok.fetched_at,
       CASE WHEN ok.key IS NULL THEN 'failed'
            WHEN NOT coalesce(json_valid(ok.body), false) THEN 'malformed'
            WHEN json_type(ok.body) = 'OBJECT' AND len(json_keys(ok.body)) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       g.attempts, ok.body
FROM g LEFT JOIN ok ON g.source = ok.source AND g.key IS NOT DISTINCT FROM ok.key
"""
