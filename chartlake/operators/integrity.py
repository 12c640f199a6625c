"""Checks of the reporting model's relationships before it is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.calendar import calendar

#: Child table and column, parent table and column.
RELATIONSHIPS = [
    ("fact_popularity", "content_id", "dim_content", "content_id"), ("fact_popularity", "load_date", "calendar", "date"),
    ("dim_season", "content_id", "dim_content", "content_id"), ("dim_episode", "season_key", "dim_season", "season_key"),
    *((f"bridge_{name}", "content_id", "dim_content", "content_id") for name in ("genre", "interest", "network", "company", "person")),
    *((f"bridge_{name}", key, f"dim_{name}", key) for name, key in (
        ("genre", "genre_name"), ("interest", "interest_name"), ("network", "network_id"), ("company", "company_id"), ("person", "person_id"))),
]


def key_usage(m) -> DataFrame:
    """For every relationship and key: the rows of the child and of the parent table that hold it.

    Both sides of all relationships are counted in one aggregation, so no key is joined and a key with
    very many rows is summed up where they are read.
    """
    tables = {**m.tables, "calendar": calendar(m.dim_content.sparkSession)}

    def side(relationship: tuple, is_child: bool) -> DataFrame:
        child, child_key, parent, parent_key = relationship
        table, key = (child, child_key) if is_child else (parent, parent_key)
        one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        return tables[table].select(
            F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), F.col(key).cast("string").alias("key"),
            (one if is_child else none).alias("children"), (none if is_child else one).alias("parents"),
        )

    rows = reduce(DataFrame.unionByName, [side(r, is_child) for r in RELATIONSHIPS for is_child in (True, False)])
    return rows.groupBy("child_table", "parent_table", "key").agg(F.sum("children").alias("children"), F.sum("parents").alias("parents"))


def unmatched_keys(usage: DataFrame) -> DataFrame:
    """``child_table, parent_table, key, child_rows`` of the keys that the parent table lacks."""
    return usage.filter("key IS NOT NULL AND children > 0 AND parents = 0").select("child_table", "parent_table", "key", F.col("children").alias("child_rows"))


def relationship_report(usage: DataFrame) -> DataFrame:
    """One row per relationship: missing, unmatched and repeated keys, and parent rows that nothing refers to."""
    def total(what: str, where: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(where), F.col(what))), F.lit(0)).cast("bigint")

    orphan = "key IS NOT NULL AND children > 0 AND parents = 0"
    counts = usage.groupBy("child_table", "parent_table").agg(
        total("children", "true").alias("child_rows"), total("children", "key IS NULL").alias("null_keys"), total("children", orphan).alias("orphan_rows"),
        F.count_if(F.expr(orphan)).alias("orphan_keys"), F.count_if(F.expr("key IS NOT NULL AND parents > 1")).alias("repeated_keys"),
        total("parents", "key IS NULL OR children = 0").alias("unused_parents"),
    )
    names = usage.sparkSession.createDataFrame([(child, parent) for child, _, parent, _ in RELATIONSHIPS], "child_table string, parent_table string")
    return F.broadcast(names).join(counts, ["child_table", "parent_table"], "left").na.fill(0)
