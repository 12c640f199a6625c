"""Popularity readings: landing validation, the daily snapshot and its latest day.

A reading's chart day is the UTC date of its ``loaded_at`` text. Popularity is
rounded half up to two decimals before anything is compared, so ranks and ties
depend on the rounded value only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import utc_date

POPULARITY_TYPE = "decimal(10,2)"


def rounded_popularity(c) -> F.Column:
    """Popularity rounded half up to ``decimal(10,2)``; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(POPULARITY_TYPE)


# A date and a time of day; a cast alone would also complete a year or a time by today's date.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


# A time of day without seconds; the parser wants them before a time zone.
MINUTES_PATTERN = r"^(.{10}[T ]\d{2}:\d{2})(Z|[+-].*)?$"


def loaded_time(loaded_at) -> F.Column:
    """The time in a reading's ``loaded_at`` text; null unless it is an ISO-8601 timestamp."""
    text = F.trim(F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(F.regexp_replace(text, MINUTES_PATTERN, "$1:00$2")))


def mark_landing(pulls: DataFrame) -> DataFrame:
    """Every pull row with its chart day, typed popularity and a quarantine reason (null when good).

    A row is bad when its id is null or empty, or ``loaded_at`` is null, empty or not
    an ISO-8601 timestamp.
    """
    ts = loaded_time(pulls["loaded_at"])
    reason = (
        F.when(pulls["id"].isNull() | (pulls["id"] == ""), F.lit("missing_id"))
        .when(ts.isNull(), F.lit("bad_loaded_at"))
    )
    return pulls.select(
        utc_date(ts).alias("load_date"),
        "id",
        "type",
        "secondary_id",
        rounded_popularity("popularity").alias("popularity"),
        "loaded_at",
        "ingested_at",
        reason.alias("reason"),
    )


def land_popularity(pulls: DataFrame) -> DataFrame:
    """The good pull rows, typed: ``load_date, id, type, secondary_id, popularity``.

    Rows stored twice stay twice; nothing is aggregated here.
    """
    marked = mark_landing(pulls)
    return marked.filter(F.col("reason").isNull()).select(
        "load_date", "id", "type", "secondary_id", "popularity"
    )


def quarantined_popularity(pulls: DataFrame) -> DataFrame:
    """The rejected pull rows with their reason."""
    return mark_landing(pulls).filter(F.col("reason").isNotNull())


def landing_quality(pulls: DataFrame) -> DataFrame:
    """Per landing day (UTC date of ``ingested_at``): rows landed, rows quarantined by
    reason, rows stored twice, and rows landing a day or more after their chart day."""
    marked = mark_landing(pulls).withColumn("landed_on", utc_date("ingested_at"))
    copies = marked.groupBy("id", "type", "secondary_id", "popularity", "loaded_at", "ingested_at").agg(
        F.count(F.lit(1)).alias("_k"), F.first("landed_on").alias("landed_on")
    )
    repeated = copies.groupBy("landed_on").agg(F.sum(F.col("_k") - 1).cast("bigint").alias("repeated_rows"))
    counts = marked.groupBy("landed_on").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("reason") == "missing_id").cast("bigint").alias("missing_id"),
        F.count_if(F.col("reason") == "bad_loaded_at").cast("bigint").alias("bad_loaded_at"),
        F.count_if(F.col("reason").isNull() & (F.col("landed_on") > F.col("load_date"))).cast("bigint").alias("late_rows"),
    )
    return counts.join(repeated, "landed_on", "left").select(
        "landed_on", "rows", "missing_id", "bad_loaded_at", "late_rows",
        F.coalesce(F.col("repeated_rows"), F.lit(0).cast("bigint")).alias("repeated_rows"),
    )


def daily_snapshot(landed: DataFrame) -> DataFrame:
    """One reading per title per chart day: the greatest rounded popularity and type.

    Repeated rows, second runs and a title read all day long collapse into one row.
    The aggregation is partial on the map side, so even a title holding a large share
    of all rows shuffles at most one row per input partition.
    """
    return landed.groupBy("load_date", "id").agg(
        F.max("type").alias("type"),
        F.max("popularity").alias("popularity"),
    )


def latest_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows of the most recent chart day in the data, ignoring the clock.

    The latest day is a scalar subquery inside the plan, never collected by hand.
    """
    latest = snapshot.agg(F.max("load_date")).scalar()
    return snapshot.filter(F.col("load_date") == latest).select("load_date", "id", "popularity")


def approx_daily_titles(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct titles per chart day (HyperLogLog++, relative error ``rsd``).

    The sketch is merged partially on the map side, so the day's state is a few
    kilobytes however many readings the day holds.
    """
    return snapshot.groupBy("load_date").agg(
        F.approx_count_distinct("id", rsd=rsd).cast("double").alias("titles_approx")
    )


# Reference SQL (DuckDB, raw tables registered as views) for the landing and snapshot
# rules above, used by the tests to check the DataFrame operators.
LANDED_POPULARITY_SQL = """
SELECT CAST(timezone('UTC', TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ)) AS DATE) AS load_date,
       id, type, secondary_id,
       CAST(CAST(CAST(popularity AS VARCHAR) AS DECIMAL(18,3)) AS DECIMAL(10,2)) AS popularity
FROM popularity_pulls
WHERE id IS NOT NULL AND id <> ''
  AND TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ) IS NOT NULL
"""

DAILY_SNAPSHOT_SQL = f"""
SELECT load_date, id, max(type) AS type, max(popularity) AS popularity
FROM ({LANDED_POPULARITY_SQL}) landed
GROUP BY load_date, id
"""

LATEST_SNAPSHOT_SQL = f"""
WITH s AS ({DAILY_SNAPSHOT_SQL})
SELECT load_date, id, popularity FROM s WHERE load_date = (SELECT max(load_date) FROM s)
"""

LANDING_QUALITY_SQL = """
WITH m AS (
    SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS landed_on,
           CAST(timezone('UTC', TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ)) AS DATE) AS load_date,
           CASE WHEN id IS NULL OR id = '' THEN 'missing_id'
                WHEN TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ) IS NULL THEN 'bad_loaded_at' END AS reason
    FROM popularity_pulls
),
c AS (
    SELECT landed_on, count(*) AS rows,
           count(*) FILTER (WHERE reason = 'missing_id') AS missing_id,
           count(*) FILTER (WHERE reason = 'bad_loaded_at') AS bad_loaded_at,
           count(*) FILTER (WHERE reason IS NULL AND landed_on > load_date) AS late_rows
    FROM m GROUP BY 1
),
r AS (
    SELECT landed_on, sum(k - 1) AS repeated_rows FROM (
        SELECT min(landed_on) AS landed_on, count(*) AS k FROM m
        GROUP BY id, type, secondary_id, popularity, loaded_at, ingested_at
    ) x GROUP BY 1
)
SELECT c.landed_on, CAST(c.rows AS BIGINT) AS rows, CAST(c.missing_id AS BIGINT) AS missing_id,
       CAST(c.bad_loaded_at AS BIGINT) AS bad_loaded_at, CAST(c.late_rows AS BIGINT) AS late_rows,
       CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM c LEFT JOIN r USING (landed_on)
"""
