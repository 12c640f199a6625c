"""The headline measures in total and by every dimension of the model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.measures import SUM_POPULARITY, roi_expr

#: Dimension, its bridge and the bridge column that names the member.
BRIDGED = [
    ("genre", "bridge_genre", "genre_name"), ("interest", "bridge_interest", "interest_name"),
    ("company", "bridge_company", "company_id"), ("network", "bridge_network", "network_id"),
    ("person", "bridge_person", "person_id"),
]


def measure_breakdown(m) -> DataFrame:
    """Titles, popularity, risers, votes, money and return per ``(dimension, member)``.

    A title counts once in each of its groups, however many bridge rows link it. Readings
    of the latest day without a title add their popularity to the total and the null type.
    """
    today = m.fact.filter(F.col("load_date") == m.latest()).groupBy("content_id").agg(
        F.sum("popularity").alias("popularity"), F.max(F.col("rank_change") < 0).alias("rose")
    )
    titles = m.dim_content.select("content_id", "content_type", "vote_count", "budget", "revenue", F.lit(True).alias("titled"))
    values = titles.join(today, "content_id", "full")
    whole = F.explode(F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("member")),
        F.struct(F.lit("type").alias("dimension"), F.col("content_type").alias("member")),
    ))
    links = reduce(DataFrame.unionByName, [
        m.tables[bridge].select("content_id", F.lit(dimension).alias("dimension"), F.col(key).cast("string").alias("member")).distinct()
        for dimension, bridge, key in BRIDGED
    ])
    columns = ["dimension", "member", "titled", "popularity", "rose", "vote_count", "budget", "revenue"]
    rows = values.withColumn("g", whole).select("g.*", *columns[2:]).unionByName(
        links.join(values.filter("titled"), "content_id").select(columns)
    )
    return rows.groupBy("dimension", "member").agg(
        F.count("titled").alias("total_content"),
        F.sum("popularity").cast(SUM_POPULARITY).alias("popularity_today"),
        F.nullif(F.count_if(F.col("titled") & F.col("rose")), F.lit(0)).cast("bigint").alias("risers"),
        F.sum("vote_count").cast("bigint").alias("total_votes"),
        F.sum("budget").cast("bigint").alias("total_budget"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
        roi_expr(F.col("revenue"), F.col("budget")).alias("roi"),
    )
