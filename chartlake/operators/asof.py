"""As-of joins: for every row, the last row of another table at or before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, readings: DataFrame, key: str, time: str, read_time: str, values: list[str], period: str = "day") -> DataFrame:
    """``rows`` with ``read_time`` and ``values`` of the last reading of the same key at or before ``time``.

    Both are null without such a reading; no row is added or lost. Of readings at one time the
    greatest values count. A key may have any number of readings: both tables are merged and passed
    through in order within one key and ``period``, and only the last reading of every period is
    carried on to later periods.
    """
    cut = lambda c: F.date_trunc(period, F.col(c)).alias("_period")
    taken = F.struct(F.col(read_time).alias("_at"), *values)
    own = rows.select(F.col(key).alias("_key"), cut(time), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    read = readings.filter(F.col(read_time).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("_key"), cut(read_time), taken.alias("_read"))

    periods = read.groupBy("_key", "_period").agg(F.max("_read").alias("_last"), F.lit(False).alias("_asked")).unionByName(
        own.select("_key", "_period", F.lit(None).cast(read.schema["_read"].dataType).alias("_last"), F.lit(True).alias("_asked")).distinct()
    ).groupBy("_key", "_period").agg(F.max("_last").alias("_last"), F.max("_asked").alias("_asked"))
    earlier = Window.partitionBy("_key").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.withColumn("_read", F.last("_last", ignorenulls=True).over(earlier)).filter(F.col("_asked") & F.col("_read").isNotNull())

    merged = own.unionByName(read.unionByName(carried.select("_key", "_period", "_read")), allowMissingColumns=True)
    # At one time readings come first, the greatest of them last.
    order = [F.coalesce("_time", "_read._at"), F.col("_row").isNotNull(), F.col("_read")]
    so_far = Window.partitionBy("_key", "_period").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_found", F.last("_read", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())
    return found.select("_row.*", F.col("_found._at").alias(read_time), *[F.col(f"_found.{v}").alias(v) for v in values])
