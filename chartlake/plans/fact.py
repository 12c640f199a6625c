"""Keeping the stored popularity fact equal to the history of all readings landed so far.

Readings arrive late, so a run cannot know beforehand which days they change. Each run therefore
leaves a record: how many readings every chart day had, and a checksum over them. The next run
compares that record with the readings that it finds, restates what the changed days can alter, and
rewrites only days whose rows really differ.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators import popularity, ranking
from chartlake.sources.tables import path_exists, read_optional, read_table, replace_days, write_overwrite

RECORD = "load_date DATE, readings BIGINT, checksum DECIMAL(38,0)"

CHANGES = (
    "load_date DATE, content_id STRING, change STRING, rank INT, popularity DECIMAL(10,2), rank_change INT, "
    "is_new_joiner BOOLEAN, is_leaver BOOLEAN, old_rank INT, old_popularity DECIMAL(10,2)"
)


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact with ``load_date`` discovered from its partition folders.

    Only a missing table reads as empty (a first run); other failures raise.
    """
    if not path_exists(spark, fact_path):
        return spark.createDataFrame([], schemas.FACT)
    return spark.read.schema(schemas.FACT).parquet(fact_path).select(*schemas.FACT_COLUMNS)


def day_record(landed: DataFrame) -> DataFrame:
    """Number and checksum of every chart day's readings, in whatever order they are stored."""
    return landed.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.xxhash64("id", "popularity").cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum")
    )


def spans_to_restate(days: set[_dt.date], changed: set[_dt.date]) -> list[tuple[_dt.date, _dt.date]]:
    """First and last day of each stretch that the changed days can alter.

    A day's fact builds on the day before, so a change reaches to the end of its unbroken run of days.
    """
    spans: list[tuple[_dt.date, _dt.date]] = []
    for day in sorted(days | changed):
        if spans and spans[-1][1] == day - _dt.timedelta(days=1):
            spans[-1] = spans[-1][0], day
        elif day in changed:
            spans.append((day, day))
    return spans


def fact_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows in which two versions of the fact differ: ``added``, ``changed`` or ``removed``."""
    values = schemas.FACT_COLUMNS[2:]
    old = stored.select("load_date", "content_id", F.struct(*values).alias("old"))
    new = fresh.select("load_date", "content_id", F.struct(*values).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return old.join(new, ["load_date", "content_id"], "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "load_date", "content_id", change.alias("change"), "new.*", F.col("old.rank").alias("old_rank"), F.col("old.popularity").alias("old_popularity")
    )


def catch_up_fact(spark: SparkSession, landed: DataFrame, fact_path: str, record_path: str, changes_path: str) -> DataFrame:
    """Brings the stored fact up to the landed readings, late ones included; returns the rows that this changed.

    ``landed`` holds all readings so far (``land_popularity`` rows). Only the days that changed readings can
    alter are ranked again, from the stored day before them. The changes are stored before the fact and the
    record after it, so a run that was stopped can simply be repeated. Without new readings nothing is
    written and no row returned.
    """
    found = {r["load_date"]: (r["readings"], r["checksum"]) for r in day_record(landed).collect()}  # one row a day
    known = {r["load_date"]: (r["readings"], r["checksum"]) for r in read_optional(spark, record_path, RECORD).collect()}
    changed = {day for day in found.keys() | known.keys() if found.get(day) != known.get(day)}
    if not changed:
        return spark.createDataFrame([], CHANGES)
    spans = spans_to_restate(found.keys() | known.keys(), changed)
    touched = reduce(or_, [F.col("load_date").between(F.lit(first), F.lit(last)) for first, last in spans])
    stored = read_fact(spark, fact_path)
    seed = stored.filter(F.col("load_date").isin([first - _dt.timedelta(days=1) for first, _ in spans]))
    ranked = ranking.daily_rank(popularity.daily_snapshot(landed.filter(touched))).checkpoint()
    fresh = ranking.rank_history(ranked, seed=seed).checkpoint()
    write_overwrite(fact_changes(stored.filter(touched), fresh), changes_path)
    changes = read_table(spark, changes_path, CHANGES)
    days = [r[0] for r in changes.select("load_date").distinct().collect()]
    if days:
        replace_days(fresh.filter(F.col("load_date").isin(days)), fact_path, "load_date", days)
    write_overwrite(spark.createDataFrame([(day, *counts) for day, counts in found.items()], RECORD).coalesce(1), record_path)
    return changes
