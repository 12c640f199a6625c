"""Calendars: a fixed date table, calendars covering a column, and date attributes on rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = _dt.date(2020, 1, 1)
DEFAULT_END = _dt.date(2030, 12, 31)


def calendar(spark: SparkSession, start: _dt.date = DEFAULT_START, end: _dt.date = DEFAULT_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: year, month names, ``MMM dd``, weekday (Sunday = 1)."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_no"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "MMM").alias("month_short"),
        F.date_format("date", "MMM dd").alias("month_day"),
        F.dayofweek("date").alias("weekday"),
        F.date_format("date", "EEE").alias("day_name"),
    )


def calendar_for(df: DataFrame, col: str) -> DataFrame:
    """A calendar of the whole years covering the non-null values of a date column.

    The year range is a one-row aggregate; the days are generated from it, so the
    calendar's size depends only on the span of years.
    """
    span = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).filter(F.col("_lo").isNotNull())
    days = span.select(
        F.explode(
            F.sequence(F.make_date(F.year("_lo"), F.lit(1), F.lit(1)), F.make_date(F.year("_hi"), F.lit(12), F.lit(31)))
        ).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter("date").cast("string")).alias("quarter"),
        F.month("date").alias("month_no"),
        F.date_format("date", "MMMM").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def with_calendar(df: DataFrame, col: str, cal: DataFrame, attrs: list[str]) -> DataFrame:
    """Attach calendar attributes on the date part of ``col``; null outside the calendar.

    The calendar is bounded by its date range (4,018 rows by default), so it is
    broadcast.
    """
    picked = cal.select(F.col("date").alias("_cal_date"), *attrs)
    return df.join(F.broadcast(picked), F.to_date(df[col]) == picked["_cal_date"], "left").drop("_cal_date")


DATE_LEVELS = {0: "day", 1: "month", 3: "quarter", 7: "year", 15: "all"}


def date_rollup(df: DataFrame, col: str, aggs: list) -> DataFrame:
    """Aggregates at year, quarter, month and day of a date column, with subtotals.

    ``level`` names the grain of each row (``day``, ``month``, ``quarter``, ``year``,
    ``all``); columns finer than the level are null. One ``rollup`` computes every
    level in one shuffle.
    """
    d = F.to_date(F.col(col))
    keyed = df.select(
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"), d.alias("day"), "*"
    )
    rolled = keyed.rollup("year", "quarter", "month", "day").agg(*aggs, F.grouping_id().alias("_g"))
    level = F.coalesce(*[F.when(F.col("_g") == g, F.lit(name)) for g, name in DATE_LEVELS.items()])
    return rolled.select(level.alias("level"), "year", "quarter", "month", "day", *[c for c in rolled.columns if c not in
                                                                                   ("year", "quarter", "month", "day", "_g")])
