"""All measures of the model under any grouping of titles.

A title's figures are gathered once, in a form that can be added up: sums and counts instead of means,
the least and the greatest company instead of their number. Each grouping then lists its groups' titles,
each title once per group, and a single aggregation over all groupings finishes the measures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import type_label, valid_date
from chartlake.operators.measures import title_episodes

#: Bridge and dimension through which a column groups titles, with their common key.
PARTNERS = {
    "genre_name": ("bridge_genre", None, "genre_name"), "interest_name": ("bridge_interest", None, "interest_name"),
    "company_id": ("bridge_company", None, "company_id"), "company_name": ("bridge_company", "dim_company", "company_id"),
    "network_id": ("bridge_network", None, "network_id"), "network_name": ("bridge_network", "dim_network", "network_id"),
    "person_id": ("bridge_person", None, "person_id"), "person_name": ("bridge_person", "dim_person", "person_id"),
    "role_type": ("bridge_person", None, "person_id"),
}


def title_figures(m) -> DataFrame:
    """One row per title with its figures, and one for each title id that only the latest day's fact has."""
    today = m.fact.filter(F.col("load_date") == m.latest()).groupBy("content_id").agg(F.sum("rank").alias("rank"), F.sum("rank_change").alias("rank_change"))
    episodes = title_episodes(m).groupBy("content_id").agg(
        F.sum("runtime_minutes").alias("runtime"),
        F.count_distinct(F.when(F.col("runtime_minutes").isNotNull(), F.col("episode_key"))).alias("timed"),
        F.sum("vote_count").alias("votes"), F.sum(F.col("average_rating").cast("decimal(20,6)")).alias("score"), F.count("average_rating").alias("scored"),
        F.min(valid_date("air_date")).alias("first_aired"), F.max(valid_date("air_date")).alias("last_aired"),
    )
    networks = m.bridge_network.groupBy("content_id").agg(F.count(F.lit(1)).alias("networks"))
    companies = m.bridge_company.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("companies"), F.min("company_id").alias("least_company"), F.max("company_id").alias("greatest_company")
    )
    titles = m.dim_content.select(
        "content_id", F.lit(True).alias("titled"), "runtime_minutes", "average_rating", "revenue",
        (type_label("content_type") == "Movie").alias("film"), (valid_date("release_date") > m.latest()).alias("oncoming"),
    )
    joined = reduce(lambda left, right: left.join(right, "content_id", "left"), [episodes, networks, companies], titles).join(today, "content_id", "full")
    mean_runtime = F.round(F.col("runtime").cast("decimal(38,6)") / F.nullif("timed", F.lit(0)), 0)
    good = F.col("average_rating") >= 7
    return joined.select(
        "content_id", "titled", "rank", "rank_change", "film", "oncoming", "runtime", "votes", "score", "scored", "first_aired", "last_aired",
        "networks", "companies", "least_company", "greatest_company", F.col("average_rating").cast("decimal(20,6)").alias("rating"),
        (good & (F.col("runtime_minutes") <= 90)).alias("quick"), (F.col("revenue") >= 500_000_000).alias("global"),
        (good & (mean_runtime > 0) & (mean_runtime <= 45) & (F.col("runtime") > 0) & (F.col("runtime") <= 480)).alias("binge"),
    )


def group_titles(m, by: list[str]) -> DataFrame:
    """Distinct ``content_id`` and ``by`` columns of the titles; partners are inner-joined, so a title without any has no group.

    Besides the columns of the title dimension, those of PARTNERS can be named. Columns of one bridge stay
    together: a person's name and role are those of one credit.
    """
    found = m.dim_content.select("content_id", *[c for c in by if c not in PARTNERS])
    for bridge in dict.fromkeys(PARTNERS[c][0] for c in by if c in PARTNERS):
        columns = [c for c in by if c in PARTNERS and PARTNERS[c][0] == bridge]
        links = m.tables[bridge]
        for dimension, key in {PARTNERS[c][1:] for c in columns if PARTNERS[c][1]}:
            links = links.join(m.tables[dimension].select(key, *[c for c in columns if PARTNERS[c][1] == dimension]), key)
        found = found.join(links.select("content_id", *columns), "content_id")
    return found.distinct()


def measures_by(m, groupings: dict[str, list[str]]) -> DataFrame:
    """``level``, the grouping columns and sixteen measures, for every named grouping at once.

    ``groupings`` gives the columns of each level, such as ``{"all": [], "genre": ["genre_name"]}``; columns
    that a level doesn't use are null. Fact rows of the latest day without a title count where no column is
    asked for, and in the group without a value where only title columns are.
    """
    columns = list(dict.fromkeys(c for by in groupings.values() for c in by))
    figures = title_figures(m)
    untitled = figures.filter("titled IS NULL").select("content_id")

    def members(level: str, by: list[str]) -> DataFrame:
        found = group_titles(m, by)
        if not any(c in PARTNERS for c in by):
            found = found.unionByName(untitled, allowMissingColumns=True)
        types = {f.name: f.dataType for f in found.schema}
        return found.select("content_id", F.lit(level).alias("level"), *[F.col(c) if c in types else F.lit(None).alias(c) for c in columns])

    rows = reduce(DataFrame.unionByName, [members(level, by) for level, by in groupings.items()]).join(figures, "content_id")

    def number(flag: str):
        return F.count_if(F.coalesce(F.col(flag), F.lit(False))).alias(flag)

    sums = rows.groupBy("level", *columns).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rank", "rank_change", "runtime", "votes", "networks", "companies")],
        *[number(c) for c in ("quick", "binge", "global", "oncoming")],
        F.sum("score").alias("score"), F.sum("scored").alias("scored"), F.sum("rating").alias("rating"), F.min("first_aired").alias("first_aired"),
        F.max("last_aired").alias("last_aired"), F.min("least_company").alias("least_company"), F.max("greatest_company").alias("greatest_company"),
        F.min("film").alias("films"),
    )
    mean_score = F.round(F.col("score") / F.nullif("scored", F.lit(0)), 1).cast("double")
    return sums.select(
        "level", *columns, F.col("rank").alias("rank_today"), F.col("rank_change").alias("rank_change_today"), F.col("quick").alias("quick_watch"),
        F.col("binge").alias("binge_worthy"), F.col("global").alias("global_reach"), "oncoming", F.col("runtime").alias("series_runtime"),
        F.col("votes").alias("episode_votes"), mean_score.alias("avg_series_score"), F.col("first_aired").alias("earliest_air_date"),
        F.col("last_aired").alias("latest_air_date"), F.col("networks").alias("network_count"),
        F.when(F.col("least_company") == F.col("greatest_company"), F.col("companies")).alias("company_count"),
        F.when(F.col("films"), F.col("rating").cast("double")).otherwise(mean_score).alias("typewise_score"),
    )
