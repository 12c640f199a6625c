"""Display columns and drill-throughs: the wide title profile, episode and season labels,
leaderboards, headline cards and import clean-ups of the reporting model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import (
    characters_text,
    compact_number,
    countdown_label,
    date_label,
    duration_label,
    movement_label,
    or_dash,
    ratio_label,
    role_label,
    short_text,
    type_label,
    unified_runtime,
    valid_date,
)
from chartlake.operators import measures


def conform_titles(m) -> DataFrame:
    """The title dimension as the reporting model loads it: typed release date, upper-case language."""
    return m.dim_content.select(
        "content_id",
        "content_type",
        "primary_title",
        valid_date("release_date").alias("release_date"),
        F.upper("original_language").alias("original_language"),
    )


def conform_credits(m) -> DataFrame:
    """Person credits with characters as text and readable role names."""
    return m.bridge_person.select(
        "content_id",
        "person_id",
        "role_type",
        "order_no",
        role_label("role_type").alias("role_label"),
        characters_text("character_names").alias("characters_text"),
    )


def release_countdown(m) -> DataFrame:
    """Years, months and days from the latest chart day to each title's release."""
    return m.dim_content.select(
        "content_id", countdown_label(m.latest(), valid_date("release_date")).alias("days_left")
    )


def _episode_type_display(m) -> DataFrame:
    ep = m.dim_episode
    top = ep.groupBy("content_id").agg(F.max("season_number").alias("_top"))
    status = m.dim_content.select("content_id", "status")
    rows = ep.join(top, "content_id", "left").join(status, "content_id", "left")
    t = F.col("episode_type")
    display = (
        F.when(t.isNull(), F.lit("-"))
        .when(t == "standard", F.lit("Normal"))
        .when(t == "mid_season", F.lit("Mid-Season"))
        .when(t == "finale", F.when((F.col("status") == "Ended") & (F.col("season_number") == F.col("_top")), F.lit("Final"))
              .otherwise(F.lit("Season Final")))
    )
    return rows.withColumn("type_display", display)


def episode_labels(m) -> DataFrame:
    """Readable episode type, telling a series finale from a season finale."""
    return _episode_type_display(m).select("episode_key", "content_id", "season_number", "type_display")


def episode_profile(m) -> DataFrame:
    """Episode display columns: runtime label, readable type and printable air date."""
    return _episode_type_display(m).select(
        "episode_key",
        duration_label("runtime_minutes").alias("runtime_display"),
        "type_display",
        date_label(valid_date("air_date"), "dd-MM-yyyy").alias("air_date_label"),
    )


def season_order(m) -> DataFrame:
    """Seasons of each title in season-number order, with printable air date and short overview."""
    w = Window.partitionBy("content_id").orderBy(F.col("season_number").asc_nulls_last(), "season_key")
    return m.dim_season.select(
        "season_key",
        "content_id",
        "name",
        F.row_number().over(w).cast("int").alias("ordinal"),
        date_label(valid_date("air_date"), "dd-MM-yyyy").alias("air_date_label"),
        short_text("overview").alias("overview_short"),
    )


def content_profile(m) -> DataFrame:
    """The title dimension with all its calculated display columns, one wide row per title."""
    stats = measures.episode_stats(m).select("content_id", "series_runtime", "avg_episode_runtime")
    base = m.dim_content.select("content_id", "content_type", "runtime_minutes", "trailer", "overview", "release_date")
    rows = (
        base.join(stats, "content_id", "left")
        .join(measures.genre_list(m), "content_id", "left")
        .join(measures.interest_list(m), "content_id", "left")
        .join(measures.top_cast(m), "content_id", "left")
        .join(measures.top_networks(m), "content_id", "left")
        .join(measures.top_companies(m), "content_id", "left")
    )
    return rows.select(
        "content_id",
        type_label("content_type").alias("type_display"),
        duration_label("runtime_minutes").alias("runtime_display"),
        F.col("series_runtime").alias("total_runtime_series"),
        duration_label("series_runtime").alias("total_runtime_series_display"),
        "avg_episode_runtime",
        duration_label("avg_episode_runtime").alias("avg_episode_runtime_display"),
        unified_runtime("runtime_minutes", "avg_episode_runtime").alias("runtime_united"),
        "genres",
        "sub_genres",
        "cast",
        "networks",
        "production_companies",
        or_dash("networks").alias("networks_display"),
        or_dash("trailer").alias("trailer_display"),
        short_text("overview").alias("overview_short"),
        countdown_label(m.latest(), valid_date("release_date")).alias("days_left"),
    )


def votes_label(c) -> F.Column:
    """Votes as ``999``, ``1.3 K`` or ``2.5 M``, rounded once, half away from zero."""
    v = F.col(c).cast("decimal(20,0)")

    def scaled(unit: int, suffix: str) -> F.Column:
        return F.concat(F.round(v / F.lit(unit), 1).cast("decimal(20,1)").cast("string"), F.lit(suffix))

    return F.when(v < 1000, v.cast("string")).when(v < 1_000_000, scaled(1000, " K")).when(v.isNotNull(), scaled(1_000_000, " M"))


def label_positions(m) -> DataFrame:
    """Runtime labels of every title with their place by length, and the label of its episode votes.

    Reports sort labels by these positions instead of by letters. A label stands for one
    number of minutes, so the distinct minutes are numbered, across tasks; none comes first.
    """
    from chartlake.operators.numbering import ranged_row_number

    stats = measures.episode_stats(m).select("content_id", "avg_episode_runtime", "series_runtime", "episode_votes")
    rows = m.dim_content.select("content_id", "runtime_minutes").join(stats, "content_id", "left")
    shown = {"runtime": "runtime_minutes", "avg_episode_runtime": "avg_episode_runtime", "total_runtime_series": "series_runtime"}
    columns = ["content_id"]
    for label, minutes in shown.items():
        place = ranged_row_number(rows.select(minutes).distinct(), [], [F.col(minutes).asc_nulls_first()], f"{label}_position")
        place = place.withColumnRenamed(minutes, "_minutes")
        rows = rows.join(place, F.col(minutes).eqNullSafe(F.col("_minutes"))).drop("_minutes")
        columns += [duration_label(minutes).alias(f"{label}_display"), f"{label}_position"]
    return rows.select(*columns, votes_label("episode_votes").alias("episode_votes_label"))


def leaderboard(m, n: int = 10) -> DataFrame:
    """Titles ranked within their type at ``n`` or better on the latest day, with movement."""
    today = measures.type_rank_today(m).filter(F.col("type_rank_today") <= n)
    change = measures.type_rank_change(m)
    titles = m.dim_content.select("content_id", "primary_title")
    return today.join(titles, "content_id").join(change, "content_id", "left").select(
        "content_id", "content_type", "primary_title", "type_rank_today", "type_rank_change", "movement_label"
    )


def overall_top(m, n: int = 10) -> DataFrame:
    """The ``n`` best-ranked titles of the latest day across all types, with their movement.

    A top-k report: the limit is the feature. Spark keeps the best ``n`` per task
    before one final merge, so the whole day is never sorted in one place.
    """
    latest = m.fact.filter((F.col("load_date") == m.latest()) & F.col("rank").isNotNull())
    titles = m.dim_content.select("content_id", "content_type", "primary_title")
    top = latest.orderBy("rank", "content_id").limit(n)
    return top.join(titles, "content_id", "left").select(
        "content_id", "content_type", "primary_title", "rank", "rank_change", movement_label("rank_change").alias("movement_label")
    )


def measure_cards(m) -> DataFrame:
    """Headline figures formatted for display over all titles."""
    totals = m.dim_content.agg(
        F.sum("vote_count").alias("_votes"),
        F.sum("budget").alias("_budget"),
        F.sum("revenue").alias("_revenue"),
        measures.roi_expr(F.col("revenue"), F.col("budget")).alias("_roi"),
    )
    return totals.select(
        date_label(m.latest(), "dd/MM/yyyy").alias("latest_label"),
        compact_number("_votes").alias("votes_label"),
        compact_number("_budget", "$").alias("budget_label"),
        compact_number("_revenue", "$").alias("revenue_label"),
        ratio_label("_roi").alias("roi_label"),
        ratio_label("_roi", percent=True).alias("roi_pct_label"),
    )


def title_details(m, ids: list[str]) -> DataFrame:
    """Drill-through: each chosen title with its seasons and their episodes.

    A season without episodes gives one row with null episode columns; a title
    without seasons gives one row with null season and episode columns.
    """
    spark = m.dim_content.sparkSession
    chosen = spark.createDataFrame([(i,) for i in ids], "content_id string")
    titles = m.dim_content.join(chosen, "content_id", "left_semi").select("content_id", "primary_title")
    seasons = m.dim_season.select(
        "season_key", F.col("content_id").alias("_sc"), "season_number", F.col("name").alias("season_name")
    )
    episodes = m.dim_episode.select(
        F.col("season_key").alias("_es"), "episode_key", "episode_number", F.col("primary_title").alias("episode_title")
    )
    rows = titles.join(seasons, titles["content_id"] == seasons["_sc"], "left").join(
        episodes, F.col("season_key") == F.col("_es"), "left"
    )
    return rows.select(
        "content_id", "primary_title", "season_key", "season_number", "season_name", "episode_key", "episode_number", "episode_title"
    )


# Display names of the reporting model's columns, per table.
DISPLAY_NAMES = {
    "dim_content": {
        "content_type": "Type", "primary_title": "Title", "original_title": "Original Title", "overview": "Overview",
        "release_date": "Release Date", "runtime_minutes": "Runtime (Min.)", "status": "Status",
        "original_language": "Language", "trailer": "Trailer", "content_poster": "Poster", "average_rating": "Score",
        "vote_count": "Total Vote", "content_homepage": "Homepage", "tagline": "Tagline", "budget": "Budget",
        "revenue": "Revenue",
    },
    "dim_episode": {
        "air_date": "Air Date", "average_rating": "Score", "episode_number": "Episode No", "season_number": "Season No.",
        "primary_title": "Title", "original_title": "Original Title", "runtime_minutes": "Runtime (Min.)",
        "still_path": "Poster", "vote_count": "Total Vote", "episode_type": "Episode Type",
    },
    "dim_season": {
        "air_date": "Air Date", "episode_count": "Total Episodes", "name": "Name", "overview": "Overview",
        "poster_path": "Poster", "season_number": "Season No.",
    },
    "dim_person": {"person_name": "Name", "person_homepage": "Homepage", "person_poster": "Poster"},
    "dim_company": {"company_name": "Prod. Companies", "company_poster": "Poster"},
    "dim_network": {"network_name": "Networks", "network_poster": "Poster"},
    "dim_genre": {"genre_name": "Genres"},
    "dim_interest": {"interest_name": "Sub Genres"},
    "fact_popularity": {"popularity": "Popularity", "rank": "Rank", "rank_change": "Rank Change"},
}


def conform(m, display_names: bool = False):
    """The model as the reporting layer imports it.

    Release, air and load dates become dates (only valid ``yyyy-MM-dd`` text), the
    language is upper-cased, credits get readable roles and character text; with
    ``display_names`` the columns take their report names.
    """
    from chartlake.plans.model import Model, Tables

    t = Tables({name: (lambda n=name: m.tables[n]) for name in m.tables})
    t["dim_content"] = lambda: m.dim_content.withColumns({
        "release_date": valid_date("release_date"), "original_language": F.upper("original_language"),
    })
    t["dim_episode"] = lambda: m.dim_episode.withColumn("air_date", valid_date("air_date"))
    t["dim_season"] = lambda: m.dim_season.withColumn("air_date", valid_date("air_date"))
    t["bridge_person"] = lambda: m.bridge_person.withColumns({
        "role_type": role_label("role_type"), "character_names": characters_text("character_names"),
    })
    if display_names:
        plain = t
        t = Tables({name: (lambda n=name: plain[n]) for name in plain})
        for name, renames in DISPLAY_NAMES.items():
            if name in plain:
                t[name] = lambda n=name, r=renames: plain[n].withColumnsRenamed(r)
    return Model(t, parent=m.parent, predicates=m.predicates)


def sort_by_value(df: DataFrame, label: str, value: str, partition: list | None = None) -> DataFrame:
    """Order a label by its numeric companion and emit the 1-based ordinal of that order.

    Runtime labels sort by minutes and season names by season number; with
    ``partition`` the ordinal restarts per group.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(F.col(value).asc_nulls_last(), F.col(label))
    return df.withColumn(f"{label}_order", F.dense_rank().over(w).cast("int"))
