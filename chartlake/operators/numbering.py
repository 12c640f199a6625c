"""Row numbering across many tasks, for orderings too large for one window partition.

A window ranks each partition of its ``PARTITION BY`` in a single task, and a window
without ``PARTITION BY`` ranks everything in one task. ``ranged_row_number`` instead
range-partitions rows on the group and order columns (sampling the full ordering, so
even one huge group or one huge block of equal values is split), sorts within each
task, and adds to each task's local position the number of rows of the same group
in earlier tasks, taken from a small per-task count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranged_row_number(df: DataFrame, groups: list[str], order: list[Column], name: str = "row_number",
                      partitions: int | None = None, kind: str = "int") -> DataFrame:
    """``row_number() OVER (PARTITION BY groups ORDER BY order)`` computed over many tasks.

    ``kind`` is the type of the numbers, ``long`` where a group can hold over two billion rows.

    The sorted rows are checkpointed to the session's checkpoint folder: the numbering
    reads them twice and both reads must see the same task boundaries. The count table
    has at most (tasks + groups) rows and is broadcast.
    """
    from chartlake.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    full = [F.col(g).asc() for g in groups] + list(order)
    tagged = (
        df.repartitionByRange(n, *full).sortWithinPartitions(*full)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_og{i}") for i, g in enumerate(groups)], "_off", "_base"
    )
    cond = [F.col("_pid") == F.col("_opid")] + [F.col(g).eqNullSafe(F.col(f"_og{i}")) for i, g in enumerate(groups)]
    joined = tagged.join(F.broadcast(offsets), cond)
    number = (F.col("_off") + F.col("_mid") - F.col("_base") + 1).cast(kind)
    return joined.select(*df.columns, number.alias(name))
