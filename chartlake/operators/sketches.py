"""Distinct titles of any period from small stored summaries, one for each day and genre.

A summary is a HyperLogLog sketch. Sketches of several days merge into that of all their titles, so months
and years never read the history again, and a new day adds its own sketches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's registers: a standard error of 0.8 %, in at most 16 KB.
REGISTERS = 14

SKETCHES = "genre_name STRING, all_titles BOOLEAN, titles BINARY, load_date DATE"


def daily_sketches(ranked: DataFrame, genres: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """A sketch of the titles ranked on each day, and one for each of the day's genres.

    ``ranked`` has ``load_date, content_id``, ``genres`` links titles to ``genre_name``. The row of all
    titles is marked ``all_titles`` and has no genre.
    """
    sketch = F.hll_sketch_agg("content_id", registers).alias("titles")
    whole = ranked.groupBy("load_date").agg(sketch).select(F.lit(None).cast("string").alias("genre_name"), F.lit(True).alias("all_titles"), "titles", "load_date")
    by_genre = ranked.join(genres.filter("genre_name IS NOT NULL").select("content_id", "genre_name"), "content_id")
    return whole.unionByName(
        by_genre.groupBy("load_date", "genre_name").agg(sketch).select("genre_name", F.lit(False).alias("all_titles"), "titles", "load_date")
    )


def titles_by_period(sketches: DataFrame, levels: tuple[str, ...] = ("day", "month", "year")) -> DataFrame:
    """``level, period_start, genre_name, titles_approx`` from stored sketches; a title counts once in a period."""
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("level"), F.date_trunc(name, "load_date").cast("date").alias("period_start")) for name in levels]))
    return sketches.select("genre_name", "all_titles", "titles", periods.alias("p")).groupBy("p.level", "p.period_start", "genre_name", "all_titles").agg(
        F.hll_sketch_estimate(F.hll_union_agg("titles")).cast("double").alias("titles_approx")
    ).drop("all_titles")
