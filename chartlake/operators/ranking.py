"""Daily ranks and the popularity fact: movers, joiners and leavers.

The fact holds, for every chart day, one row per ranked title plus one *leaver* row
per title that was in the previous calendar day's fact (active or leaver) but is
missing from the day's snapshot. Leavers carry rank null, popularity 0.00 and change
999, and repeat every day until the title returns (as a joiner) or a day without a
run breaks the chain.

``rank_history`` builds every day in one pass, without a day-by-day loop: within a
run of consecutive chart days, a title is a leaver on each day after an appearance
up to the day before its next appearance (or the run's last day).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schemas import FACT_COLUMNS

LEAVER_CHANGE = 999


def daily_rank(snapshot: DataFrame) -> DataFrame:
    """Rank each day's titles 1..N by popularity descending, nulls last, ties by id.

    Films and series are ranked together. A title's rank is the number of titles with a
    greater popularity, read off a running total over the day's distinct values, plus its
    place by id among those with its own. So no task orders all titles of a day.
    """
    keyed = snapshot.select("load_date", F.col("id").alias("content_id"), "popularity")
    greater = Window.partitionBy("load_date").orderBy(F.col("popularity").desc_nulls_last())
    values = (
        keyed.groupBy("load_date", "popularity").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("load_date").alias("_day"), F.col("popularity").alias("_value"),
            F.coalesce(F.sum("_n").over(greater.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        )
    )
    place = F.row_number().over(Window.partitionBy("load_date", "popularity").orderBy("content_id"))
    placed = keyed.withColumn("_place", place)
    same = (placed["load_date"].eqNullSafe(values["_day"])) & (placed["popularity"].eqNullSafe(values["_value"]))
    return placed.join(values, same).select(
        "load_date", "content_id", (F.col("_before") + F.col("_place")).cast("int").alias("rank"), "popularity"
    )


def day_runs(days: DataFrame) -> DataFrame:
    """Map each chart day to its run of consecutive days: ``load_date, run_id, run_end, run_start``.

    The input holds one row per distinct day, so this tiny table is ranked in one
    partition and broadcast back; its size is the number of chart days.
    """
    w = Window.orderBy("load_date")
    runs = days.select("load_date").distinct().withColumn(
        "run_id", F.date_sub(F.col("load_date"), F.row_number().over(w).cast("int"))
    )
    by_run = Window.partitionBy("run_id")
    return runs.withColumn("run_end", F.max("load_date").over(by_run)).withColumn(
        "run_start", F.min("load_date").over(by_run)
    )


def _leaver_rows(dates: F.Column, content_id: F.Column) -> list:
    return [
        dates.alias("load_date"),
        content_id.alias("content_id"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(0).cast("decimal(10,2)").alias("popularity"),
        F.lit(LEAVER_CHANGE).cast("int").alias("rank_change"),
        F.lit(False).alias("is_new_joiner"),
        F.lit(True).alias("is_leaver"),
    ]


def rank_history(ranked: DataFrame, seed: DataFrame | None = None, carry_leavers: bool = True) -> DataFrame:
    """The whole fact for every day of ``ranked``, equal to running the daily job day by day.

    ``ranked`` is ``daily_rank`` output. ``seed`` optionally holds stored fact rows of
    one earlier day (active or leaver rows); it stands in for the days before the
    first ranked day, so a restatement can resume from a stored day. With
    ``carry_leavers=False`` a leaver is emitted only on the day after it left.
    """
    active = ranked.select("load_date", "content_id", "rank", "popularity", F.lit(False).alias("_seed"))
    if seed is not None:
        active = active.unionByName(
            seed.select("load_date", "content_id", "rank", "popularity", F.lit(True).alias("_seed"))
        )
    runs = day_runs(active.select("load_date"))
    rows = active.join(F.broadcast(runs), "load_date")
    w = Window.partitionBy("content_id", "run_id").orderBy("load_date")
    rows = (
        rows.withColumn("prev_date", F.lag("load_date").over(w))
        .withColumn("prev_rank", F.lag("rank").over(w))
        .withColumn("next_date", F.lead("load_date").over(w))
    )
    prev_rank = F.when(F.col("prev_date") == F.date_sub(F.col("load_date"), 1), F.col("prev_rank"))
    actives = rows.filter(~F.col("_seed")).select(
        "load_date",
        "content_id",
        "rank",
        "popularity",
        F.when(prev_rank.isNull(), F.lit(0)).otherwise(F.col("rank") - prev_rank).cast("int").alias("rank_change"),
        prev_rank.isNull().alias("is_new_joiner"),
        F.lit(False).alias("is_leaver"),
    )
    first = F.date_add(F.col("load_date"), 1)
    last = F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("run_end"))
    if not carry_leavers:
        last = F.least(last, first)
    gaps = rows.filter(first <= last).select(
        "content_id", F.explode(F.sequence(first, last)).alias("gap_date")
    )
    leavers = gaps.select(*_leaver_rows(F.col("gap_date"), F.col("content_id")))
    return actives.unionByName(leavers).select(*FACT_COLUMNS)


def previous_day(fact: DataFrame, day: F.Column) -> DataFrame:
    """Ranks of calendar day ``day - 1`` from the fact, leaver rows included (rank null).

    Columns: ``content_id, prev_rank, prev_date``. The date filter reaches the scan,
    so a fact stored by ``load_date`` reads one partition.
    """
    return fact.filter(F.col("load_date") == F.date_sub(day, 1)).select(
        "content_id", F.col("rank").alias("prev_rank"), F.col("load_date").alias("prev_date")
    )


def rank_movement(ranked: DataFrame, prev: DataFrame, day: F.Column) -> DataFrame:
    """Active rows of a day compared with the previous day's ranks.

    ``rank_change = rank - prev_rank`` (negative is a rise), 0 for a joiner; a title
    that was absent or a leaver the day before is a joiner.
    """
    today = ranked.filter(F.col("load_date") == day)
    joined = today.join(prev.select("content_id", "prev_rank"), "content_id", "left")
    return joined.select(
        "load_date",
        "content_id",
        "rank",
        "popularity",
        F.when(F.col("prev_rank").isNull(), F.lit(0)).otherwise(F.col("rank") - F.col("prev_rank")).cast("int").alias("rank_change"),
        F.col("prev_rank").isNull().alias("is_new_joiner"),
        F.lit(False).alias("is_leaver"),
    )


def leavers(snapshot: DataFrame, prev: DataFrame, day: F.Column) -> DataFrame:
    """Titles in the previous day's fact but missing from the day's snapshot.

    ``prev`` is ``previous_day`` output; each leaver row is dated the day after it.
    """
    today_ids = snapshot.filter(F.col("load_date") == day).select(F.col("id").alias("content_id"))
    gone = prev.join(today_ids, "content_id", "left_anti")
    return gone.select(*_leaver_rows(F.date_add(F.col("prev_date"), 1), F.col("content_id")))


def fact_for_day(snapshot: DataFrame, ranked: DataFrame, fact: DataFrame, day: F.Column) -> DataFrame:
    """One day's complete fact partition: ranked titles plus leavers."""
    prev = previous_day(fact, day)
    return rank_movement(ranked, prev, day).unionByName(leavers(snapshot, prev, day)).select(*FACT_COLUMNS)


def ranks_on(readings: DataFrame, day: _dt.date) -> DataFrame:
    """``daily_rank`` of one day, from readings of which a title may have several."""
    today = readings.filter(F.col("load_date") == F.lit(day))
    return daily_rank(today.groupBy("load_date", "id").agg(F.max("popularity").alias("popularity")))


def ranks_before(readings: DataFrame, day: _dt.date, days: set[_dt.date]) -> DataFrame:
    """``previous_day`` of a day's fact without building any fact.

    Within the run of consecutive chart days that ends the day before, the fact of that day
    holds every title seen so far: with its rank, or as a leaver without one. ``days`` are the
    chart days of the readings. Only ids are read of the days before the last.
    """
    first, before = day, day - _dt.timedelta(days=1)
    while first - _dt.timedelta(days=1) in days:
        first -= _dt.timedelta(days=1)
    seen = readings.filter((F.col("load_date") >= F.lit(first)) & (F.col("load_date") < F.lit(day))).select(F.col("id").alias("content_id")).distinct()
    ranks = ranks_on(readings, before).select("content_id", F.col("rank").alias("prev_rank"))
    return seen.join(ranks, "content_id", "left").withColumn("prev_date", F.lit(before))


def chart_days(readings: DataFrame) -> set[_dt.date]:
    """The days that have readings, one value a day."""
    return {row[0] for row in readings.select("load_date").distinct().collect()}


def fact_of_day(readings: DataFrame, day: _dt.date) -> DataFrame:
    """The complete fact of one day, without building earlier days; a day without readings has no rows."""
    days = chart_days(readings)
    ranked, before = ranks_on(readings, day), ranks_before(readings, day, days if day in days else set())
    gone = leavers(ranked.withColumnRenamed("content_id", "id"), before, F.lit(day))
    return rank_movement(ranked, before, F.lit(day)).unionByName(gone).select(*FACT_COLUMNS)


def chart_stays(ranked: DataFrame) -> DataFrame:
    """Each title's stays on the chart: runs of consecutive days on which it was ranked.

    Columns ``content_id, first_day, last_day, days, best_rank``. Consecutive days of a
    title share ``load_date - row_number``; the window per title holds at most one row
    per chart day.
    """
    w = Window.partitionBy("content_id").orderBy("load_date")
    keyed = ranked.withColumn("_stay", F.date_sub(F.col("load_date"), F.row_number().over(w).cast("int")))
    return keyed.groupBy("content_id", "_stay").agg(
        F.min("load_date").alias("first_day"),
        F.max("load_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.min("rank").alias("best_rank"),
    ).drop("_stay")


def rank_volatility(fact: DataFrame) -> DataFrame:
    """Per title, how much its rank swings from one chart day to the next.

    Only active rows that follow an active day count (joiners and leavers carry no
    day-over-day move). Columns ``content_id, moves, mean_abs_change, max_abs_change``;
    ``mean_abs_change`` has two decimals, rounded half up.
    """
    moves = fact.filter(~F.col("is_leaver") & ~F.col("is_new_joiner"))
    return moves.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.round(F.avg(F.abs(F.col("rank_change")).cast("decimal(20,0)")), 2).cast("decimal(20,2)").alias("mean_abs_change"),
        F.max(F.abs(F.col("rank_change"))).alias("max_abs_change"),
    )


def chart_movers(fact: DataFrame, single_day: bool = False) -> DataFrame:
    """Who rose, fell, held, joined and left on the latest day of the fact.

    With ``single_day`` the fact already holds one day and is used as it is.
    """
    day = fact if single_day else fact.filter(F.col("load_date") == fact.agg(F.max("load_date")).scalar())
    movement = (
        F.when(F.col("is_new_joiner"), F.lit("joined"))
        .when(F.col("is_leaver"), F.lit("left"))
        .when(F.col("rank_change") < 0, F.lit("rose"))
        .when(F.col("rank_change") > 0, F.lit("fell"))
        .otherwise(F.lit("held"))
    )
    return day.select("content_id", "rank", "rank_change", movement.alias("movement"))


# Reference SQL (DuckDB) for the daily rank and the whole fact, used by the tests.
DAILY_RANK_SQL = """
SELECT load_date, id AS content_id,
       CAST(row_number() OVER (PARTITION BY load_date ORDER BY popularity DESC NULLS LAST, id) AS INTEGER) AS rank,
       popularity
FROM ({snapshot}) snap
"""

RANK_HISTORY_SQL = """
WITH r AS ({ranked}),
days AS (SELECT DISTINCT load_date FROM r),
runs AS (
    SELECT load_date, max(load_date) OVER (PARTITION BY run_id) AS run_end
    FROM (SELECT load_date, load_date - CAST(row_number() OVER (ORDER BY load_date) AS INTEGER) AS run_id FROM days) d
),
a AS (
    SELECT r.*, runs.run_end,
           lag(r.load_date) OVER w AS prev_date, lag(r.rank) OVER w AS prev_rank, lead(r.load_date) OVER w AS next_date
    FROM r JOIN runs USING (load_date)
    WINDOW w AS (PARTITION BY r.content_id, runs.run_end ORDER BY r.load_date)
),
active AS (
    SELECT load_date, content_id, rank, popularity,
           CAST(CASE WHEN prev_date = load_date - 1 THEN rank - prev_rank ELSE 0 END AS INTEGER) AS rank_change,
           NOT coalesce(prev_date = load_date - 1, false) AS is_new_joiner,
           false AS is_leaver
    FROM a
),
gone AS (
    SELECT CAST(g.d AS DATE) AS load_date, a.content_id, CAST(NULL AS INTEGER) AS rank,
           CAST(0 AS DECIMAL(10,2)) AS popularity, 999 AS rank_change, false AS is_new_joiner, true AS is_leaver
    FROM a, generate_series(CAST(a.load_date + 1 AS TIMESTAMP), CAST(coalesce(a.next_date - 1, a.run_end) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
    WHERE a.load_date + 1 <= coalesce(a.next_date - 1, a.run_end)
)
SELECT * FROM active UNION ALL SELECT * FROM gone
"""


def daily_rank_sql(snapshot_sql: str) -> str:
    return DAILY_RANK_SQL.format(snapshot=snapshot_sql)


def rank_history_sql(snapshot_sql: str) -> str:
    return RANK_HISTORY_SQL.format(ranked=daily_rank_sql(snapshot_sql))


def chart_movers_sql(snapshot_sql: str) -> str:
    return f"""
WITH f AS ({rank_history_sql(snapshot_sql)})
SELECT content_id, rank, rank_change,
       CASE WHEN is_new_joiner THEN 'joined' WHEN is_leaver THEN 'left' WHEN rank_change < 0 THEN 'rose'
            WHEN rank_change > 0 THEN 'fell' ELSE 'held' END AS movement
FROM f WHERE load_date = (SELECT max(load_date) FROM f)
"""


def previous_day_sql(snapshot_sql: str) -> str:
    return f"""
WITH f AS ({rank_history_sql(snapshot_sql)})
SELECT content_id, rank AS prev_rank FROM f WHERE load_date = (SELECT max(load_date) FROM f) - 1
"""


def chart_stays_sql(snapshot_sql: str) -> str:
    return f"""
WITH r AS ({daily_rank_sql(snapshot_sql)}),
k AS (SELECT *, load_date - CAST(row_number() OVER (PARTITION BY content_id ORDER BY load_date) AS INTEGER) AS stay FROM r)
SELECT content_id, min(load_date) AS first_day, max(load_date) AS last_day, count(*) AS days, min(rank) AS best_rank
FROM k GROUP BY content_id, stay
"""


def latest_fact_sql(snapshot_sql: str, where: str = "TRUE") -> str:
    """The fact rows of the latest day (optionally filtered), from the whole-history SQL."""
    return f"""
WITH f AS ({rank_history_sql(snapshot_sql)})
SELECT * FROM f WHERE load_date = (SELECT max(load_date) FROM f) AND ({where})
"""


def restated_fact_sql(snapshot_sql: str, late_window_days: int = 10) -> str:
    """Fact rows from the first chart day touched by the last ``late_window_days`` of landings."""
    return f"""
WITH f AS ({rank_history_sql(snapshot_sql)}),
cut AS (SELECT max(ingested_at) - INTERVAL {late_window_days} DAY AS c FROM popularity_pulls),
late AS (
    SELECT min(CAST(timezone('UTC', TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ)) AS DATE)) AS d
    FROM popularity_pulls, cut
    WHERE ingested_at > cut.c AND id IS NOT NULL AND id <> ''
      AND TRY_CAST(NULLIF(trim(loaded_at), '') AS TIMESTAMPTZ) IS NOT NULL
)
SELECT f.* FROM f, late WHERE f.load_date >= late.d
"""


def rank_volatility_sql(snapshot_sql: str) -> str:
    return f"""
WITH f AS ({rank_history_sql(snapshot_sql)})
SELECT content_id, count(*) AS moves,
       CAST(round(avg(CAST(abs(rank_change) AS DECIMAL(20,0))), 2) AS DECIMAL(20,2)) AS mean_abs_change,
       max(abs(rank_change)) AS max_abs_change
FROM f WHERE NOT is_leaver AND NOT is_new_joiner GROUP BY content_id
"""


def caught_up_fact_sql(snapshot_sql: str, days: int = 7) -> str:
    """Fact rows that differ between the readings landed up to ``days`` before the last landing and all readings."""
    known = f"(SELECT * FROM popularity_pulls WHERE ingested_at <= (SELECT max(ingested_at) - INTERVAL {days} DAY FROM popularity_pulls)) pulls"
    before = rank_history_sql(snapshot_sql.replace("FROM popularity_pulls", f"FROM {known}"))
    return f"""
WITH old AS ({before}), new AS ({rank_history_sql(snapshot_sql)})
SELECT new.load_date, new.content_id, CASE WHEN old.load_date IS NULL THEN 'added' ELSE 'changed' END AS change,
       new.rank, new.popularity, new.rank_change, new.is_new_joiner, new.is_leaver, old.rank AS old_rank, old.popularity AS old_popularity
FROM new LEFT JOIN old USING (load_date, content_id)
WHERE old.load_date IS NULL OR (new.rank, new.popularity, new.rank_change, new.is_new_joiner, new.is_leaver)
      IS DISTINCT FROM (old.rank, old.popularity, old.rank_change, old.is_new_joiner, old.is_leaver)
"""
