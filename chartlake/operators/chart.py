"""Chart pages and title ids: parsing list pages, attaching secondary ids, validating.

A chart page body is a JSON array of ``{"id", "type"}`` objects in list order; some
pages nest part of the list as an inner array, flattened one level. Pages whose body
is not a JSON array are quarantined. Everything happens inside one row with
higher-order functions, so parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import utc_date

# A page is read as the only element of an array and as the only field of an object, so that
# text after its end shows, a closing bracket too. Its members are told apart by their type: objects are entries, inner arrays are flattened
# one level, and everything else (a quoted text that holds JSON too) is left out.
_VALUES = "CAST(try_parse_json(concat('[', body, ']')) AS array<variant>)"
_IS_ARRAY = """coalesce(size(_values) = 1 AND startswith(schema_of_variant(_values[0]), 'ARRAY'), false)
    AND try_parse_json(concat('{"v":', body, '}')) IS NOT NULL"""
_FLATTEN_ENTRIES = """
CASE WHEN _is_array THEN flatten(transform(
    CAST(_values[0] AS array<variant>),
    e -> CASE
        WHEN startswith(schema_of_variant(e), 'OBJECT') THEN array(e)
        WHEN startswith(schema_of_variant(e), 'ARRAY')
            THEN filter(CAST(e AS array<variant>), x -> startswith(schema_of_variant(x), 'OBJECT'))
        ELSE CAST(array() AS array<variant>)
    END)) END
"""


def _with_parsed_pages(pulls: DataFrame) -> DataFrame:
    parsed = pulls.withColumn("_values", F.expr(_VALUES)).withColumn("_is_array", F.expr(_IS_ARRAY))
    return parsed.withColumn("_entries", F.expr(_FLATTEN_ENTRIES)).drop("_values")


def quarantined_pages(pulls: DataFrame) -> DataFrame:
    """Pages whose body is not a JSON array (truncated, an object, or not JSON)."""
    return _with_parsed_pages(pulls).filter(~F.col("_is_array")).drop("_entries", "_is_array")


def chart_entries(pulls: DataFrame) -> DataFrame:
    """One row per list entry: ``pull_id, list_kind, chart_date, position, id, type``.

    ``position`` is the 1-based place after flattening; ids and types are kept as
    given (null when null or absent). Duplicate pages and titles on both lists stay.
    """
    parsed = _with_parsed_pages(pulls)  # a page that is no array has no entries
    exploded = parsed.select(
        "pull_id",
        "list_kind",
        utc_date("fetched_at").alias("chart_date"),
        # The outer form parses a page once; the plain one would do so again to look for empty lists.
        F.posexplode_outer("_entries").alias("pos", "entry"),
    ).filter("pos IS NOT NULL")
    entry = {name: F.expr(f"try_variant_get(entry, '$.{name}', 'string')") for name in ("id", "type")}
    return exploded.select(
        "pull_id",
        "list_kind",
        "chart_date",
        (F.col("pos") + 1).cast("int").alias("position"),
        entry["id"].alias("id"),
        entry["type"].alias("type"),
    )


def raw_lists(pulls: DataFrame) -> DataFrame:
    """Each day's most-popular lists as records: ``chart_date, list_kind, position, id, type``.

    The latest readable fetch of a page counts (ties to the greatest ``pull_id``), and
    positions run on from page to page. Titles on both lists and repeats keep every row.
    """
    record = "transform(_entries, e -> struct(try_variant_get(e, '$.id', 'string') AS id, try_variant_get(e, '$.type', 'string') AS type))"
    parsed = _with_parsed_pages(pulls).filter("_is_array")
    pages = parsed.groupBy(utc_date("fetched_at").alias("chart_date"), "list_kind", "page").agg(
        F.max(F.struct("fetched_at", "pull_id", F.expr(record).alias("records")))["records"].alias("records")
    )
    earlier = Window.partitionBy("chart_date", "list_kind").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    placed = pages.withColumn("_before", F.coalesce(F.sum(F.size("records")).over(earlier), F.lit(0)))
    return placed.select("chart_date", "list_kind", "_before", F.posexplode("records").alias("_pos", "r")).select(
        "chart_date", "list_kind", (F.col("_before") + F.col("_pos") + 1).cast("int").alias("position"), "r.id", "r.type"
    )


def id_key(c) -> F.Column:
    """The comparison form of a title id: blanks trimmed, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def secondary_lookup(links: DataFrame) -> DataFrame:
    """One secondary id per normalized title id: ``id_key, secondary_id``.

    Among lookups with a non-empty secondary id, the latest ``looked_up_at`` wins,
    ties to the greatest secondary id. Partial aggregation keeps repeated lookups
    of one title from concentrating in one task.
    """
    found = links.filter(F.col("secondary_id").isNotNull() & (F.col("secondary_id") != ""))
    return found.groupBy(id_key("id").alias("id_key")).agg(
        F.max(F.struct("looked_up_at", "secondary_id"))["secondary_id"].alias("secondary_id")
    )


def map_external_ids(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Every chart entry with its secondary id (null when unmapped or the id is null)."""
    lookup = secondary_lookup(links)
    keyed = entries.withColumn("id_key", id_key("id"))
    return keyed.join(lookup, "id_key", "left").select("pull_id", "position", "id", "type", "secondary_id")


def content_ids(entries: DataFrame, links: DataFrame) -> DataFrame:
    """One row per distinct charted id with its greatest type and secondary id.

    Entries with a null or empty id collapse into a single row with a null id.
    """
    titles = entries.groupBy(F.nullif(F.col("id"), F.lit("")).alias("id")).agg(F.max("type").alias("type"))
    lookup = secondary_lookup(links)
    joined = titles.join(lookup, id_key(titles["id"]) == lookup["id_key"], "left")
    return joined.select(
        titles["id"],
        titles["type"],
        F.when(titles["id"].isNotNull(), lookup["secondary_id"]).alias("secondary_id"),
    )


def validate_ids(ids: DataFrame) -> DataFrame:
    """Mark each content id valid or reject it with ``missing_required_fields``.

    Valid rows have a non-null, non-empty id, secondary id and type; ``content_id``
    is the id, or ``UNKNOWN`` when the id is null or empty.
    """
    def filled(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    valid = filled("id") & filled("secondary_id") & filled("type")
    return ids.select(
        F.coalesce(F.nullif(F.col("id"), F.lit("")), F.lit("UNKNOWN")).alias("content_id"),
        "type",
        "secondary_id",
        valid.alias("is_valid"),
        F.when(~valid, F.lit("missing_required_fields")).alias("error"),
    )


def daily_content_ids(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Raw content-id rows per chart day: ``chart_date, id, type, secondary_id``.

    Only entries with a non-empty id; the type is the day's greatest for the id.
    """
    good = entries.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    days = good.groupBy("chart_date", "id").agg(F.max("type").alias("type"))
    lookup = secondary_lookup(links)
    joined = days.join(lookup, id_key(days["id"]) == lookup["id_key"], "left")
    return joined.select("chart_date", days["id"], "type", "secondary_id")


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Entries without a usable id, sent to the landing job's error output."""
    return entries.filter(F.col("id").isNull() | (F.col("id") == ""))


# Reference SQL (DuckDB) for page parsing and id lookup, used by the tests.
CHART_ENTRIES_SQL = """
WITH pages AS (
    SELECT pull_id, list_kind, CAST(timezone('UTC', fetched_at) AS DATE) AS chart_date,
           json_extract(body, '$[*]') AS elems
    FROM chart_pulls
    WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
top AS (
    SELECT pull_id, list_kind, chart_date, unnest(elems) AS e, generate_subscripts(elems, 1) AS i FROM pages
),
inner_items AS (
    SELECT pull_id, list_kind, chart_date, i, e AS item, 0 AS j FROM top WHERE json_type(e) = 'OBJECT'
    UNION ALL
    SELECT pull_id, list_kind, chart_date, i, unnest(json_extract(e, '$[*]')) AS item,
           generate_subscripts(json_extract(e, '$[*]'), 1) AS j
    FROM top WHERE json_type(e) = 'ARRAY'
)
SELECT pull_id, list_kind, chart_date,
       CAST(row_number() OVER (PARTITION BY pull_id ORDER BY i, j) AS INTEGER) AS position,
       json_extract_string(item, '$.id') AS id, json_extract_string(item, '$.type') AS type
FROM inner_items
WHERE json_type(item) = 'OBJECT'
"""

SECONDARY_LOOKUP_SQL = """
SELECT id_key, secondary_id FROM (
    SELECT lower(trim(id)) AS id_key, secondary_id,
           row_number() OVER (PARTITION BY lower(trim(id)) ORDER BY looked_up_at DESC, secondary_id DESC) AS rn
    FROM id_links WHERE secondary_id IS NOT NULL AND secondary_id <> ''
) WHERE rn = 1
"""

MAP_EXTERNAL_IDS_SQL = f"""
SELECT e.pull_id, e.position, e.id, e.type, l.secondary_id
FROM ({CHART_ENTRIES_SQL}) e LEFT JOIN ({SECONDARY_LOOKUP_SQL}) l ON lower(trim(e.id)) = l.id_key
"""

CONTENT_IDS_SQL = f"""
WITH t AS (SELECT NULLIF(id, '') AS id, max(type) AS type FROM ({CHART_ENTRIES_SQL}) e GROUP BY 1)
SELECT t.id, t.type, CASE WHEN t.id IS NOT NULL THEN l.secondary_id END AS secondary_id
FROM t LEFT JOIN ({SECONDARY_LOOKUP_SQL}) l ON lower(trim(t.id)) = l.id_key
"""

VALIDATE_IDS_SQL = f"""
SELECT coalesce(NULLIF(id, ''), 'UNKNOWN') AS content_id, type, secondary_id,
       coalesce(id <> '' AND secondary_id <> '' AND type <> '', false) AS is_valid,
       CASE WHEN coalesce(id <> '' AND secondary_id <> '' AND type <> '', false) THEN NULL
            ELSE 'missing_required_fields' END AS error
FROM ({CONTENT_IDS_SQL}) c
"""

LAND_CONTENT_IDS_SQL = f"""
WITH d AS (
    SELECT chart_date, id, max(type) AS type FROM ({CHART_ENTRIES_SQL}) e
    WHERE id IS NOT NULL AND id <> '' GROUP BY 1, 2
)
SELECT d.chart_date, d.id, d.type, l.secondary_id
FROM d LEFT JOIN ({SECONDARY_LOOKUP_SQL}) l ON lower(trim(d.id)) = l.id_key
"""


def union_charts(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Both most-popular lists in one table; duplicates (titles on both lists) are kept."""
    return movies.unionByName(series)


def popularity_snapshot(ids: DataFrame, lookups: DataFrame, run_ts) -> DataFrame:
    """Popularity readings of one run: ``id, type, secondary_id, popularity, loaded_at``.

    ``ids`` are the charted titles with their secondary ids, ``lookups`` the answers per
    secondary id (``key, status, body``). Only answered titles have a reading; its
    popularity is null where the document holds no number. Every row carries the run time.
    """
    answered = lookups.filter("status = 200").select(F.col("key").alias("secondary_id"), "body")
    value = "try_variant_get(try_parse_json(body), '$.popularity', 'variant')"
    is_number = f"schema_of_variant({value}) RLIKE '^(BIGINT|DOUBLE|FLOAT|DECIMAL)'"
    return ids.join(answered, "secondary_id").select(
        "id", "type", "secondary_id",
        F.expr(f"CASE WHEN {is_number} THEN try_variant_get(try_parse_json(body), '$.popularity', 'double') END").alias("popularity"),
        F.lit(run_ts).cast("timestamp").alias("loaded_at"),
    )
