"""Measures over the model: totals, counts, rankings and per-title aggregates.

Every measure aggregates each table at its own grain and joins the results on keys,
so bridges never multiply rows. "Latest" is the greatest load date of the whole
fact, read once per model, and fact rows without a title row are never
dropped from fact totals (they form the null type group).

Ranks of the form "1 + the number of rows with a strictly greater value" are built
from a histogram of distinct values per group, so ties (for example every title
with popularity 0) collapse into one row before any window sorts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions import type_label, valid_date

SUM_POPULARITY = "decimal(20,2)"


def _latest_fact(m) -> DataFrame:
    return m.fact.filter(F.col("load_date") == m.latest())


def _by_type(m, facts: DataFrame) -> DataFrame:
    """Fact rows with the type of their title; rows without a title get a null type."""
    types = m.dim_content.select("content_id", "content_type")
    return facts.join(types, "content_id", "left")


def _types(m) -> DataFrame:
    return m.dim_content.select("content_type").distinct()


def _count_by_type(m, flag: F.Column, name: str) -> DataFrame:
    """Distinct titles per type meeting ``flag``; 0 (never null) when none do."""
    counted = m.dim_content.groupBy("content_type").agg(
        F.count_distinct(F.when(flag, F.col("content_id"))).alias(name)
    )
    return counted.select("content_type", F.col(name).cast("bigint").alias(name))


def strictly_greater_rank(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name = 1 + count of rows of the same group with a strictly greater value``.

    Rows are first counted per distinct ``(groups, value)``; the running total over
    that histogram gives each value its rank, which is joined back. Equal values
    (such as a large block of zeros) become a single histogram row. Without groups
    there is one histogram for all rows, so rows are numbered across tasks instead
    and each value takes the number of its first row.
    """
    from chartlake.operators.numbering import ranged_row_number

    if groups:
        hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*groups).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ranks = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    else:
        numbered = ranged_row_number(df.select(value), [], [F.col(value).desc()], "_rn")
        ranks = numbered.groupBy(value).agg(F.min("_rn").cast("int").alias(name))
    cond = [df[g].eqNullSafe(ranks[g]) for g in groups] + [df[value].eqNullSafe(ranks[value])]
    return df.join(ranks, cond, "left").select(df["*"], ranks[name])


# ----------------------------------------------------------------- fact measures

def latest_date(m) -> DataFrame:
    """The greatest load date of the whole fact."""
    return m.fact.agg(F.max("load_date").alias("latest_date"))


def popularity_today(m) -> DataFrame:
    """Sum of popularity on the latest day by title type (leavers add 0.00)."""
    return _by_type(m, _latest_fact(m)).groupBy("content_type").agg(
        F.sum("popularity").cast(SUM_POPULARITY).alias("popularity_today")
    )


def rank_today(m) -> DataFrame:
    """Sum of ranks on the latest day by type; null where only leavers."""
    return _by_type(m, _latest_fact(m)).groupBy("content_type").agg(
        F.sum("rank").cast("bigint").alias("rank_today")
    )


def rank_change_today(m) -> DataFrame:
    """Sum of rank changes on the latest day by type, leaver sentinels (999) included."""
    return _by_type(m, _latest_fact(m)).groupBy("content_type").agg(
        F.sum("rank_change").cast("bigint").alias("rank_change_today")
    )


BRIDGE_PREDICATES = ("genres", "interests", "networks", "companies", "persons")


def _without_title_filters(m):
    """The model with title-column filters lifted and bridge filters kept.

    Filters on the title's own columns (ids, types) do not restrict these measures,
    while genre, interest, network, company and person filters still do.
    """
    from chartlake.plans.model import slice_model

    if getattr(m, "parent", None) is None:
        return m
    kept = {k: v for k, v in m.predicates.items() if k in BRIDGE_PREDICATES}
    whole = _without_title_filters(m.parent)
    return slice_model(whole, **kept) if kept else whole


def _ranked_then_sliced(m, ranked: DataFrame) -> DataFrame:
    """Keep only the sliced model's titles of a ranking computed on the whole model."""
    if getattr(m, "parent", None) is None:
        return ranked
    return ranked.join(m.dim_content.select("content_id"), "content_id", "left_semi")


def max_popularity_today(m) -> DataFrame:
    """Highest popularity among all fact rows of the latest day; title filters are lifted."""
    return _latest_fact(_without_title_filters(m)).agg(F.max("popularity").alias("max_popularity_today"))


def min_popularity_today(m) -> DataFrame:
    """Lowest popularity on the latest day among rows that are not leavers; title filters are lifted."""
    return _latest_fact(_without_title_filters(m)).agg(
        F.min(F.when(~F.col("is_leaver"), F.col("popularity"))).alias("min_popularity_today")
    )


def popularity_trend(m) -> DataFrame:
    """Daily popularity totals by title type over the whole history."""
    return _by_type(m, m.fact).groupBy("load_date", "content_type").agg(
        F.sum("popularity").cast(SUM_POPULARITY).alias("popularity")
    )


def date_rollup(m) -> DataFrame:
    """Popularity of the fact at day, month, quarter, year and overall levels."""
    from chartlake.operators.calendar import date_rollup as rollup

    return rollup(m.fact.select("load_date", "popularity"), "load_date",
                  [F.sum("popularity").cast(SUM_POPULARITY).alias("popularity")])


def popularity_previous(m) -> DataFrame:
    """Each title's popularity on its own last chart date before the latest day."""
    before = m.fact.filter(F.col("load_date") < m.latest())
    last = before.groupBy("content_id").agg(
        F.max(F.struct("load_date", "popularity")).alias("_p")
    )
    return last.select("content_id", F.col("_p.load_date").alias("previous_date"), F.col("_p.popularity").alias("popularity_previous"))


# ----------------------------------------------------------------- title measures

def total_content(m) -> DataFrame:
    """Distinct titles by type."""
    return m.dim_content.groupBy("content_type").agg(F.count_distinct("content_id").cast("bigint").alias("total_content"))


def title_totals(m) -> DataFrame:
    """Total votes, budget and revenue by type."""
    return m.dim_content.groupBy("content_type").agg(
        F.sum("vote_count").cast("bigint").alias("total_votes"),
        F.sum("budget").cast("bigint").alias("total_budget"),
        F.sum("revenue").cast("bigint").alias("total_revenue"),
    )


def roi_expr(revenue: F.Column, budget: F.Column) -> F.Column:
    """(Σ revenue − Σ budget) / Σ budget: null revenue counts as 0; null when Σ budget is 0 or null."""
    rev = F.sum(F.coalesce(revenue, F.lit(0))).cast("decimal(38,0)")
    bud = F.sum(budget).cast("decimal(38,0)")
    return F.when(bud != 0, ((rev - bud).cast("double") / bud.cast("double")))


def roi(m) -> DataFrame:
    """Return on investment by type as a ratio of sums."""
    return m.dim_content.groupBy("content_type").agg(roi_expr(F.col("revenue"), F.col("budget")).alias("roi"))


def quick_watch(m) -> DataFrame:
    """Titles with a runtime of at most 90 minutes and a rating of at least 7, by type."""
    flag = F.col("runtime_minutes").isNotNull() & (F.col("runtime_minutes") <= 90) & (F.col("average_rating") >= 7)
    return _count_by_type(m, flag, "quick_watch")


def global_reach(m) -> DataFrame:
    """Titles with revenue of at least 500 million, by type."""
    return _count_by_type(m, F.col("revenue") >= 500_000_000, "global_reach")


def oncoming(m) -> DataFrame:
    """Titles released strictly after the latest chart day, by type."""
    return _count_by_type(m, valid_date("release_date") > m.latest(), "oncoming")


def risers(m) -> DataFrame:
    """Titles whose latest fact row has a negative rank change, by type; null when none."""
    rose = _latest_fact(m).filter(F.col("rank_change") < 0).select("content_id").distinct()
    flagged = m.dim_content.join(rose.withColumn("_rose", F.lit(True)), "content_id", "left")
    counted = flagged.groupBy("content_type").agg(F.count_distinct(F.when(F.col("_rose"), F.col("content_id"))).alias("_n"))
    return counted.select("content_type", F.nullif(F.col("_n"), F.lit(0)).cast("bigint").alias("risers"))


# ----------------------------------------------------------------- episodes

def title_episodes(m) -> DataFrame:
    """Episodes with the title of their season (episodes reach titles only through seasons)."""
    seasons = m.dim_season.select("season_key", F.col("content_id").alias("title_id"))
    return m.dim_episode.join(seasons, "season_key").drop("content_id").withColumnRenamed("title_id", "content_id")


def episode_stats(m) -> DataFrame:
    """Per-title episode aggregates at the title grain, computed once."""
    ep = title_episodes(m)
    return ep.groupBy("content_id").agg(
        F.sum("runtime_minutes").cast("bigint").alias("series_runtime"),
        F.count_distinct(F.when(F.col("runtime_minutes").isNotNull(), F.col("episode_key"))).alias("_rt_eps"),
        F.sum(F.col("average_rating").cast("decimal(20,6)")).alias("_score_sum"),
        F.count("average_rating").alias("_score_n"),
        F.sum("vote_count").cast("bigint").alias("episode_votes"),
        F.min(valid_date("air_date")).alias("earliest_air_date"),
        F.max(valid_date("air_date")).alias("latest_air_date"),
    ).select(
        "content_id",
        "series_runtime",
        F.when(F.col("_rt_eps") > 0, F.round(F.col("series_runtime").cast("decimal(38,6)") / F.col("_rt_eps"), 0))
        .cast("bigint").alias("avg_episode_runtime"),
        F.when(F.col("_score_n") > 0, F.round(F.col("_score_sum") / F.col("_score_n"), 1)).cast("double").alias("avg_series_score"),
        "episode_votes",
        "earliest_air_date",
        "latest_air_date",
    )


def per_title(m, *columns: str) -> DataFrame:
    """Episode aggregates for every title of ``dim_content`` (null without episodes)."""
    return m.dim_content.select("content_id").join(episode_stats(m), "content_id", "left").select("content_id", *columns)


def series_runtime(m) -> DataFrame:
    return per_title(m, "series_runtime")


def avg_episode_runtime(m) -> DataFrame:
    return per_title(m, "avg_episode_runtime")


def avg_series_score(m) -> DataFrame:
    return per_title(m, "avg_series_score")


def episode_votes(m) -> DataFrame:
    return per_title(m, "episode_votes")


def air_date_range(m) -> DataFrame:
    return per_title(m, "earliest_air_date", "latest_air_date")


def binge_worthy(m) -> DataFrame:
    """Series with average episodes of at most 45 minutes, at most 480 in all, rated 7 or more."""
    stats = episode_stats(m).select("content_id", "avg_episode_runtime", "series_runtime")
    titles = m.dim_content.select("content_id", "content_type", "average_rating").join(stats, "content_id", "left")
    flag = (
        (F.col("avg_episode_runtime") > 0) & (F.col("avg_episode_runtime") <= 45)
        & (F.col("series_runtime") > 0) & (F.col("series_runtime") <= 480)
        & (F.col("average_rating") >= 7)
    )
    counted = titles.groupBy("content_type").agg(F.count_distinct(F.when(flag, F.col("content_id"))).alias("binge_worthy"))
    return counted.select("content_type", F.col("binge_worthy").cast("bigint"))


def typewise_score(m) -> DataFrame:
    """A film's own rating, or the mean episode rating for series."""
    stats = episode_stats(m).select("content_id", "avg_series_score")
    titles = m.dim_content.select("content_id", "content_type", "average_rating").join(stats, "content_id", "left")
    label = type_label("content_type")
    return titles.select(
        "content_id",
        label.alias("type_label"),
        F.when(label == "Movie", F.col("average_rating")).otherwise(F.col("avg_series_score")).alias("typewise_score"),
    )


# ----------------------------------------------------------------- bridges

def network_count(m) -> DataFrame:
    """Bridge rows per network (titles carried), 0 when none."""
    counts = m.bridge_network.groupBy("network_id").agg(F.count(F.lit(1)).alias("_n"))
    return m.dim_network.select("network_id").join(counts, "network_id", "left").select(
        "network_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("network_count")
    )


def company_count(m, single_only: bool = True) -> DataFrame:
    """Bridge rows per title, shown only when the title has exactly one company.

    With ``single_only=False`` it is a plain count of the title's bridge rows (null
    when it has none).
    """
    counts = m.bridge_company.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("company_id").alias("_d")
    )
    shown = F.when(F.col("_d") == 1, F.col("_n")) if single_only else F.col("_n")
    return m.dim_content.select("content_id").join(counts, "content_id", "left").select(
        "content_id", shown.cast("bigint").alias("company_count")
    )


def _name_list(m, bridge: DataFrame, name_col: str, out: str, limit: int | None = None,
               names: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """Names per title, sorted ascending (binary order) and joined by ', '.

    Each partner counts once per title; different partners of one name are listed each.

    With ``limit``, only the first names in that order are kept; the cut is applied
    with a per-title window so only the kept names are gathered.
    """
    pairs = bridge
    if names is not None:
        pairs = bridge.select("content_id", key).distinct().join(names, key).select("content_id", name_col)
    else:
        pairs = pairs.select("content_id", name_col).distinct()
    pairs = pairs.filter(F.col(name_col).isNotNull())
    if limit is not None:
        w = Window.partitionBy("content_id").orderBy(F.col(name_col))
        pairs = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= limit)
    lists = pairs.groupBy("content_id").agg(F.array_join(F.array_sort(F.collect_list(name_col)), ", ").alias(out))
    return m.dim_content.select("content_id").join(lists, "content_id", "left")


def genre_list(m) -> DataFrame:
    """Each title's genres as one sorted, comma-separated text; null when none."""
    return _name_list(m, m.bridge_genre, "genre_name", "genres")


def interest_list(m) -> DataFrame:
    """Each title's interests (sub-genres) as one sorted, comma-separated text."""
    return _name_list(m, m.bridge_interest, "interest_name", "sub_genres")


def _top_by_reach(m, bridge: DataFrame, names: DataFrame, key: str, name_col: str, out: str, n: int) -> DataFrame:
    """Each title's ``n`` partners with the most titles overall, then by name; ties at the cut kept."""
    reach = bridge.groupBy(key).agg(F.count_distinct("content_id").alias("_reach"))
    pairs = bridge.select("content_id", key).distinct().join(names, key).join(reach, key)
    w = Window.partitionBy("content_id").orderBy(F.col("_reach").desc(), F.col(name_col))
    kept = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    lists = kept.groupBy("content_id").agg(F.sort_array(F.collect_list(F.struct("_r", name_col))).alias("_l"))
    text = F.array_join(F.transform("_l", lambda x: x[name_col]), ", ")
    return m.dim_content.select("content_id").join(lists.select("content_id", text.alias(out)), "content_id", "left")


def top_networks(m, n: int = 3, weight: str = "title") -> DataFrame:
    """Each title's first ``n`` networks as one text.

    ``weight="title"`` counts within the title, where every network counts once, so
    the first names in binary order win; ``"global"`` ranks networks by the number
    of titles they carry, then by name.
    """
    names = m.dim_network.select("network_id", "network_name")
    if weight == "global":
        return _top_by_reach(m, m.bridge_network, names, "network_id", "network_name", "networks", n)
    return _name_list(m, m.bridge_network, "network_name", "networks", n, names, "network_id")


def top_companies(m, n: int = 3, weight: str = "title") -> DataFrame:
    """Each title's first ``n`` production companies as one text (``weight`` as in ``top_networks``)."""
    names = m.dim_company.select("company_id", "company_name")
    if weight == "global":
        return _top_by_reach(m, m.bridge_company, names, "company_id", "company_name", "production_companies", n)
    return _name_list(m, m.bridge_company, "company_name", "production_companies", n, names, "company_id")


def top_cast(m, n: int = 3) -> DataFrame:
    """Names of the ``n`` first-billed actors or actresses, ties at the cut kept."""
    credits = m.bridge_person.filter(
        F.lower(F.col("role_type")).isin("actor", "actress") & F.col("order_no").isNotNull()
    ).select("content_id", "person_id", "order_no")
    named = credits.join(m.dim_person.select("person_id", "person_name"), "person_id")
    w = Window.partitionBy("content_id").orderBy("order_no")
    kept = named.withColumn("_r", F.rank().over(w)).filter(F.col("_r") <= n)
    lists = kept.groupBy("content_id").agg(
        F.array_sort(F.collect_list(F.struct("order_no", "person_name"))).alias("_l")
    )
    text = F.array_join(F.transform("_l", lambda x: x["person_name"]), ", ")
    return m.dim_content.select("content_id").join(lists.select("content_id", text.alias("cast")), "content_id", "left")


# ----------------------------------------------------------------- within-type ranks

def type_rank_today(m) -> DataFrame:
    """Rank among titles of the same type by popularity on the latest day; ties share.

    On a sliced model the ranks are those of the whole model, kept for its titles.
    """
    if getattr(m, "parent", None) is not None:
        return _ranked_then_sliced(m, type_rank_today(m.root))
    today = _latest_fact(m).groupBy("content_id").agg(F.max("popularity").alias("_p"))
    titles = m.dim_content.select("content_id", "content_type").join(today, "content_id", "left")
    titles = titles.withColumn("_p", F.coalesce(F.col("_p"), F.lit(0).cast("decimal(10,2)")))
    ranked = strictly_greater_rank(titles, ["content_type"], "_p", "type_rank_today")
    return ranked.select("content_id", "content_type", "type_rank_today")


def type_rank_previous(m, missing_rank: int | None = 1) -> DataFrame:
    """Within-type rank on each title's own last chart date before the latest day.

    On that date a title without a fact row, or with a null popularity, counts as 0,
    which never beats a title's own popularity, so only titles with a row that day
    are counted. A title with no earlier fact row gets ``missing_rank``. A sliced
    model keeps the whole model's ranks.
    """
    if getattr(m, "parent", None) is not None:
        return _ranked_then_sliced(m, type_rank_previous(m.root, missing_rank))
    titles = m.dim_content.select("content_id", "content_type")
    before = m.fact.filter(F.col("load_date") < m.latest()).join(titles, "content_id")
    per_day = before.groupBy("load_date", "content_id", "content_type").agg(
        F.coalesce(F.max("popularity"), F.lit(0).cast("decimal(10,2)")).alias("_p")
    )
    ranked = strictly_greater_rank(per_day, ["load_date", "content_type"], "_p", "_rank")
    last = ranked.groupBy("content_id").agg(F.max(F.struct("load_date", "_rank")).alias("_l"))
    out = titles.join(last, "content_id", "left")
    return out.select(
        "content_id", F.coalesce(F.col("_l._rank"), F.lit(missing_rank).cast("int")).alias("type_rank_previous")
    )


def type_rank_change(m) -> DataFrame:
    """Within-type rank today minus the previous one, with its movement label."""
    from chartlake.functions import movement_label

    today = type_rank_today(m)
    prev = type_rank_previous(m)
    joined = today.join(prev, "content_id")
    change = (F.col("type_rank_today") - F.col("type_rank_previous")).cast("int")
    return joined.select("content_id", change.alias("type_rank_change"), movement_label(change).alias("movement_label"))


def hidden_gems_rank(m, min_rating: float = 7.0) -> DataFrame:
    """Dense rank by votes ascending (null as 0) among titles rated at least ``min_rating``.

    Only the distinct vote counts are ranked, then joined back to the titles. Their
    ranking has no group to partition by, so they are numbered across tasks.
    """
    from chartlake.operators.numbering import ranged_row_number

    if getattr(m, "parent", None) is not None:
        return _ranked_then_sliced(m, hidden_gems_rank(m.root, min_rating))
    titles = m.dim_content.select("content_id", "average_rating", F.coalesce(F.col("vote_count"), F.lit(0)).alias("_v"))
    gems = titles.filter(F.col("average_rating") >= min_rating)
    values = gems.select("_v").distinct()
    dense = ranged_row_number(values, [], [F.col("_v").asc()], "hidden_gems_rank")
    ranked = gems.join(dense, "_v").select("content_id", "hidden_gems_rank")
    return titles.select("content_id").join(ranked, "content_id", "left")


def _partner_leaderboard(m, bridge: DataFrame, dim: DataFrame, key: str, name: str, rank_name: str) -> DataFrame:
    pairs = bridge.select(key, "content_id").distinct()
    today = _latest_fact(m).filter(~F.col("is_leaver")).groupBy("content_id").agg(F.max("popularity").alias("_p"))
    sums = pairs.join(today, "content_id").groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("titles_on_chart"),
        F.sum("_p").cast(SUM_POPULARITY).alias("popularity_today"),
    )
    partners = dim.select(key, name).join(sums, key, "left").select(
        key, name,
        F.coalesce(F.col("titles_on_chart"), F.lit(0).cast("bigint")).alias("titles_on_chart"),
        "popularity_today",
        F.coalesce(F.col("popularity_today"), F.lit(-1).cast(SUM_POPULARITY)).alias("_score"),
    )
    ranked = strictly_greater_rank(partners, [], "_score", rank_name)
    return ranked.select(key, name, "titles_on_chart", "popularity_today", rank_name)


def network_leaderboard(m) -> DataFrame:
    """Networks ranked by the latest day's popularity of the titles they carry.

    Each title counts once per network. ``titles_on_chart`` counts titles ranked that
    day (leavers excluded); ``popularity_today`` sums their popularity (null when
    none charts); ``network_rank`` is 1 + the networks with a strictly greater sum,
    networks without any charting title ranking last together.
    """
    return _partner_leaderboard(m, m.bridge_network, m.dim_network, "network_id", "network_name", "network_rank")


def company_leaderboard(m) -> DataFrame:
    """Production companies ranked like ``network_leaderboard``, by their titles' popularity today."""
    return _partner_leaderboard(m, m.bridge_company, m.dim_company, "company_id", "company_name", "company_rank")


def genre_trend(m) -> DataFrame:
    """Daily popularity per genre over the whole history; a title counts once per genre.

    The genre pairs are distinct before joining the fact, so a title listed twice
    under one genre is not summed twice.
    """
    pairs = m.bridge_genre.select("content_id", "genre_name").distinct()
    rows = m.fact.select("load_date", "content_id", "popularity", "is_leaver").join(pairs, "content_id")
    return rows.groupBy("load_date", "genre_name").agg(
        F.count_distinct(F.when(~F.col("is_leaver"), F.col("content_id"))).cast("bigint").alias("titles"),
        F.sum("popularity").cast(SUM_POPULARITY).alias("popularity"),
    )


def genre_slice_totals(m) -> DataFrame:
    """Titles, today's popularity and votes per genre; a title counts once in each of its genres."""
    pairs = m.bridge_genre.select("genre_name", "content_id").distinct()
    today = _latest_fact(m).groupBy("content_id").agg(F.sum("popularity").alias("_p"))
    votes = m.dim_content.select("content_id", "vote_count")
    rows = pairs.join(today, "content_id", "left").join(votes, "content_id", "left")
    sums = rows.groupBy("genre_name").agg(
        F.count_distinct("content_id").cast("bigint").alias("total_content"),
        F.sum("_p").cast(SUM_POPULARITY).alias("popularity_today"),
        F.sum("vote_count").cast("bigint").alias("total_votes"),
    )
    genres = m.dim_genre.select("genre_name")
    joined = genres.join(sums, genres["genre_name"].eqNullSafe(sums["genre_name"]), "left")
    return joined.select(
        genres["genre_name"],
        F.coalesce(sums["total_content"], F.lit(0).cast("bigint")).alias("total_content"),
        sums["popularity_today"],
        sums["total_votes"],
    )


# Reference SQL (DuckDB) for the measures, used by the tests. ``gold`` maps table
# names to their reference SQL and ``fact`` is the fact's reference SQL.
VALID_DATE_SQL = "CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({x} AS DATE) END"

DURATION_SQL = (
    "CASE WHEN {m} IS NULL THEN '-' WHEN {m} < 60 THEN CAST({m} AS VARCHAR) || 'm' "
    "WHEN {m} % 60 = 0 THEN CAST({m} // 60 AS VARCHAR) || 'h' "
    "ELSE CAST({m} // 60 AS VARCHAR) || 'h ' || CAST({m} % 60 AS VARCHAR) || 'm' END"
)


_ONE_DECIMAL_SQL = "CAST(round(CAST({v} AS DECIMAL(38,6)) / {d}, 1) AS DECIMAL(38,1))::VARCHAR"
_COMPACT_SQL = (
    "CASE WHEN {v} IS NULL THEN NULL ELSE '{p}' || CASE "
    "WHEN abs({v}) < 1000 THEN CAST(round(CAST({v} AS DECIMAL(38,6)), 0) AS DECIMAL(38,0))::VARCHAR "
    "WHEN abs({v}) < 1000000 THEN " + _ONE_DECIMAL_SQL.format(v="{v}", d="1000") + " || 'K' "
    "WHEN abs({v}) < 1000000000 THEN " + _ONE_DECIMAL_SQL.format(v="{v}", d="1000000") + " || 'M' "
    "ELSE " + _ONE_DECIMAL_SQL.format(v="{v}", d="1000000000") + " || 'B' END END"
)


def measures_sql(gold: dict[str, str], fact: str) -> dict[str, str]:
    """Reference SQL of the model measures over the gold and fact reference SQL."""
    g = gold
    head = (
        f"WITH fact AS ({fact}), c AS ({g['dim_content']}), L AS (SELECT max(load_date) AS d FROM fact), "
        f"today AS (SELECT fact.* FROM fact, L WHERE fact.load_date = L.d), "
        f"eps AS (SELECT s.content_id AS title_id, e.* FROM ({g['dim_episode']}) e JOIN ({g['dim_season']}) s USING (season_key)), "
        f"stats AS (SELECT title_id AS content_id, CAST(sum(runtime_minutes) AS BIGINT) AS series_runtime, "
        f"  count(DISTINCT CASE WHEN runtime_minutes IS NOT NULL THEN episode_key END) AS rt_n, "
        f"  sum(CAST(round(average_rating * 1000) AS BIGINT)) AS s1000, count(average_rating) AS score_n, "
        f"  CAST(sum(vote_count) AS BIGINT) AS episode_votes, "
        f"  min({VALID_DATE_SQL.format(x='air_date')}) AS earliest_air_date, max({VALID_DATE_SQL.format(x='air_date')}) AS latest_air_date "
        f"  FROM eps GROUP BY 1), "
        f"stats2 AS (SELECT *, CASE WHEN rt_n > 0 THEN CAST((2 * series_runtime + rt_n) // (2 * rt_n) AS BIGINT) END AS avg_episode_runtime, "
        f"  CASE WHEN score_n > 0 THEN CAST((2 * s1000 + 100 * score_n) // (200 * score_n) AS DOUBLE) / 10 END AS avg_series_score FROM stats), "
        f"titles AS (SELECT c.*, stats2.series_runtime, stats2.avg_episode_runtime, stats2.avg_series_score, stats2.episode_votes, "
        f"  stats2.earliest_air_date, stats2.latest_air_date FROM c LEFT JOIN stats2 USING (content_id)) "
    )

    def by_type_count(flag: str, name: str) -> str:
        return head + f"SELECT content_type, CAST(count(DISTINCT CASE WHEN {flag} THEN content_id END) AS BIGINT) AS {name} FROM titles, L GROUP BY content_type"

    def per_title(cols: str) -> str:
        return head + f"SELECT content_id, {cols} FROM titles"

    def fact_by_type(expr: str, name: str) -> str:
        return head + f"SELECT c.content_type, {expr} AS {name} FROM today LEFT JOIN c USING (content_id) GROUP BY 1"

    def names(bridge: str, dim: str | None, key: str | None, name: str, out: str, limit: int | None) -> str:
        src = f"SELECT b.content_id, {key}, d.{name} FROM ({g[bridge]}) b JOIN ({g[dim]}) d USING ({key})" if dim else f"SELECT content_id, {name} FROM ({g[bridge]}) b"
        lim = f"WHERE rn <= {limit}" if limit else ""
        return head + (
            f", pairs AS (SELECT DISTINCT * FROM ({src}) x WHERE {name} IS NOT NULL), "
            f"ranked AS (SELECT *, row_number() OVER (PARTITION BY content_id ORDER BY {name}) AS rn FROM pairs), "
            f"lists AS (SELECT content_id, string_agg({name}, ', ' ORDER BY {name}) AS {out} FROM ranked {lim} GROUP BY 1) "
            f"SELECT c.content_id, lists.{out} FROM c LEFT JOIN lists USING (content_id)"
        )

    type_today = head + (
        ", p AS (SELECT content_id, max(popularity) AS p FROM today GROUP BY 1) "
        "SELECT content_id, content_type, CAST(rank() OVER (PARTITION BY content_type ORDER BY coalesce(p.p, 0) DESC) AS INTEGER) "
        "AS type_rank_today FROM c LEFT JOIN p USING (content_id)"
    )
    type_prev = head + (
        ", before AS (SELECT f.load_date, f.content_id, c.content_type, max(f.popularity) AS p FROM fact f JOIN c USING (content_id), L "
        "WHERE f.load_date < L.d GROUP BY 1, 2, 3), "
        "before0 AS (SELECT load_date, content_id, content_type, coalesce(p, 0) AS p FROM before), "
        "r AS (SELECT *, rank() OVER (PARTITION BY load_date, content_type ORDER BY p DESC) AS rk, "
        "row_number() OVER (PARTITION BY content_id ORDER BY load_date DESC) AS last FROM before0) "
        "SELECT c.content_id, CAST(coalesce(r.rk, 1) AS INTEGER) AS type_rank_previous FROM c LEFT JOIN r ON r.content_id = c.content_id AND r.last = 1"
    )
    change = (
        f"SELECT t.content_id, CAST(t.type_rank_today - p.type_rank_previous AS INTEGER) AS type_rank_change, "
        f"CASE WHEN t.type_rank_today - p.type_rank_previous < 0 THEN '+' || CAST(p.type_rank_previous - t.type_rank_today AS VARCHAR) "
        f"WHEN t.type_rank_today - p.type_rank_previous > 0 THEN '-' || CAST(t.type_rank_today - p.type_rank_previous AS VARCHAR) ELSE '' END "
        f"AS movement_label FROM ({type_today}) t JOIN ({type_prev}) p USING (content_id)"
    )
    countdown = (
        "CASE WHEN e IS NULL THEN NULL ELSE coalesce(nullif(concat_ws(' ', "
        "CASE WHEN y > 0 THEN CAST(y AS VARCHAR) || ' yrs' END, CASE WHEN mo > 0 THEN CAST(mo AS VARCHAR) || ' mths' END, "
        "CASE WHEN dd > 0 THEN CAST(dd AS VARCHAR) || ' days' END), ''), 'Same Day') END"
    )
    release = head + (
        f", rd AS (SELECT content_id, L.d AS s, {VALID_DATE_SQL.format(x='release_date')} AS e FROM c, L), "
        "ym AS (SELECT *, year(e) - year(s) - CASE WHEN make_date(year(e), month(s), 1) + CAST(day(s) - 1 AS INTEGER) > e THEN 1 ELSE 0 END AS y, "
        "(month(e) - month(s) + 12 - CASE WHEN day(e) < day(s) THEN 1 ELSE 0 END) % 12 AS mo FROM rd), "
        "ymd AS (SELECT *, CAST(e - CAST(s + to_months(CAST(12 * y + mo AS INTEGER)) AS DATE) AS BIGINT) AS dd FROM ym) "
        f"SELECT content_id, {countdown} AS days_left FROM ymd"
    )
    episode_type = (
        ", top AS (SELECT content_id, max(season_number) AS top FROM ({ep}) e GROUP BY 1) "
        "SELECT e.*, CASE WHEN e.episode_type IS NULL THEN '-' WHEN e.episode_type = 'standard' THEN 'Normal' "
        "WHEN e.episode_type = 'mid_season' THEN 'Mid-Season' WHEN e.episode_type = 'finale' THEN "
        "CASE WHEN c.status = 'Ended' AND e.season_number = top.top THEN 'Final' ELSE 'Season Final' END END AS type_display "
        "FROM ({ep}) e LEFT JOIN top USING (content_id) LEFT JOIN c USING (content_id)"
    ).format(ep=g["dim_episode"])
    labelled = head + episode_type

    def partner_sql(bridge: str, dim: str, key: str, name: str, rank_name: str) -> str:
        return head + (
            f", pairs AS (SELECT DISTINCT {key}, content_id FROM ({g[bridge]}) b), "
            "tp AS (SELECT content_id, max(popularity) AS p FROM today WHERE NOT is_leaver GROUP BY 1), "
            f"s AS (SELECT {key}, count(*) AS n, CAST(sum(tp.p) AS DECIMAL(20,2)) AS pop FROM pairs JOIN tp USING (content_id) GROUP BY 1), "
            f"d AS (SELECT x.{key}, x.{name}, CAST(coalesce(s.n, 0) AS BIGINT) AS titles_on_chart, s.pop AS popularity_today "
            f"FROM ({g[dim]}) x LEFT JOIN s USING ({key})) "
            f"SELECT *, CAST(rank() OVER (ORDER BY coalesce(popularity_today, -1) DESC) AS INTEGER) AS {rank_name} FROM d"
        )

    parts = {
        "t": per_title("content_type, runtime_minutes, trailer, overview, series_runtime, avg_episode_runtime"),
        "gl": names("bridge_genre", None, None, "genre_name", "genres", None),
        "il": names("bridge_interest", None, None, "interest_name", "sub_genres", None),
        "tn": names("bridge_network", "dim_network", "network_id", "network_name", "networks", 3),
        "tco": names("bridge_company", "dim_company", "company_id", "company_name", "production_companies", 3),
        "rc": release,
    }
    dur = DURATION_SQL.format
    profile_sql = (
        "WITH " + ", ".join(f"{k} AS ({v})" for k, v in parts.items()) + ", tc AS ({top_cast}) "
        "SELECT t.content_id, CASE WHEN upper(t.content_type) LIKE '%MOVIE%' THEN 'Movie' ELSE 'TV-Series' END AS type_display, "
        f"{dur(m='t.runtime_minutes')} AS runtime_display, t.series_runtime AS total_runtime_series, "
        f"{dur(m='t.series_runtime')} AS total_runtime_series_display, t.avg_episode_runtime, "
        f"{dur(m='t.avg_episode_runtime')} AS avg_episode_runtime_display, "
        f"{dur(m='coalesce(t.runtime_minutes, t.avg_episode_runtime)')} AS runtime_united, "
        "gl.genres, il.sub_genres, tc.cast, tn.networks, tco.production_companies, coalesce(tn.networks, '-') AS networks_display, "
        "coalesce(t.trailer, '-') AS trailer_display, "
        "CASE WHEN length(t.overview) >= 300 THEN substr(t.overview, 1, 300) || '..' ELSE t.overview END AS overview_short, rc.days_left "
        "FROM t LEFT JOIN gl USING (content_id) LEFT JOIN il USING (content_id) LEFT JOIN tc USING (content_id) "
        "LEFT JOIN tn USING (content_id) LEFT JOIN tco USING (content_id) LEFT JOIN rc USING (content_id)"
    )
    out = {
        "latest_date": f"SELECT max(load_date) AS latest_date FROM ({fact}) f",
        "popularity_today": fact_by_type("CAST(sum(today.popularity) AS DECIMAL(20,2))", "popularity_today"),
        "rank_today": fact_by_type("CAST(sum(today.rank) AS BIGINT)", "rank_today"),
        "rank_change_today": fact_by_type("CAST(sum(today.rank_change) AS BIGINT)", "rank_change_today"),
        "max_popularity_today": head + "SELECT max(popularity) AS max_popularity_today FROM today",
        "min_popularity_today": head + "SELECT min(CASE WHEN NOT is_leaver THEN popularity END) AS min_popularity_today FROM today",
        "total_content": head + "SELECT content_type, CAST(count(DISTINCT content_id) AS BIGINT) AS total_content FROM c GROUP BY 1",
        "title_totals": head + "SELECT content_type, CAST(sum(vote_count) AS BIGINT) AS total_votes, CAST(sum(budget) AS BIGINT) AS total_budget, "
        "CAST(sum(revenue) AS BIGINT) AS total_revenue FROM c GROUP BY 1",
        "roi": head + "SELECT content_type, CASE WHEN sum(budget) <> 0 THEN (CAST(sum(coalesce(revenue, 0)) AS DOUBLE) - sum(budget)) / sum(budget) END AS roi FROM c GROUP BY 1",
        "quick_watch": by_type_count("runtime_minutes IS NOT NULL AND runtime_minutes <= 90 AND average_rating >= 7", "quick_watch"),
        "global_reach": by_type_count("revenue >= 500000000", "global_reach"),
        "oncoming": by_type_count(f"{VALID_DATE_SQL.format(x='release_date')} > L.d", "oncoming"),
        "binge_worthy": by_type_count(
            "avg_episode_runtime > 0 AND avg_episode_runtime <= 45 AND series_runtime > 0 AND series_runtime <= 480 AND average_rating >= 7",
            "binge_worthy"),
        "risers": head + ", rose AS (SELECT DISTINCT content_id FROM today WHERE rank_change < 0) "
        "SELECT content_type, CAST(nullif(count(DISTINCT rose.content_id), 0) AS BIGINT) AS risers FROM c LEFT JOIN rose USING (content_id) GROUP BY 1",
        "series_runtime": per_title("series_runtime"),
        "avg_episode_runtime": per_title("avg_episode_runtime"),
        "avg_series_score": per_title("avg_series_score"),
        "episode_votes": per_title("episode_votes"),
        "air_date_range": per_title("earliest_air_date, latest_air_date"),
        "typewise_score": per_title("CASE WHEN upper(content_type) LIKE '%MOVIE%' THEN 'Movie' ELSE 'TV-Series' END AS type_label, "
                                    "CASE WHEN upper(content_type) LIKE '%MOVIE%' THEN average_rating ELSE avg_series_score END AS typewise_score"),
        "network_count": head + f", n AS (SELECT network_id, count(*) AS k FROM ({g['bridge_network']}) b GROUP BY 1) "
        f"SELECT d.network_id, CAST(coalesce(n.k, 0) AS BIGINT) AS network_count FROM ({g['dim_network']}) d LEFT JOIN n USING (network_id)",
        "company_count": head + f", n AS (SELECT content_id, count(*) AS k, count(DISTINCT company_id) AS dk FROM ({g['bridge_company']}) b GROUP BY 1) "
        "SELECT c.content_id, CAST(CASE WHEN n.dk = 1 THEN n.k END AS BIGINT) AS company_count FROM c LEFT JOIN n USING (content_id)",
        "genre_list": names("bridge_genre", None, None, "genre_name", "genres", None),
        "interest_list": names("bridge_interest", None, None, "interest_name", "sub_genres", None),
        "top_networks": names("bridge_network", "dim_network", "network_id", "network_name", "networks", 3),
        "top_companies": names("bridge_company", "dim_company", "company_id", "company_name", "production_companies", 3),
        "top_cast": head + f", cr AS (SELECT b.content_id, b.order_no, p.person_name FROM ({g['bridge_person']}) b JOIN ({g['dim_person']}) p USING (person_id) "
        "WHERE lower(b.role_type) IN ('actor', 'actress') AND b.order_no IS NOT NULL), "
        "rk AS (SELECT *, rank() OVER (PARTITION BY content_id ORDER BY order_no) AS r FROM cr), "
        "lst AS (SELECT content_id, string_agg(person_name, ', ' ORDER BY order_no, person_name) AS cast FROM rk WHERE r <= 3 GROUP BY 1) "
        "SELECT c.content_id, lst.cast FROM c LEFT JOIN lst USING (content_id)",
        "popularity_trend": head + "SELECT f.load_date, c.content_type, CAST(sum(f.popularity) AS DECIMAL(20,2)) AS popularity "
        "FROM fact f LEFT JOIN c USING (content_id) GROUP BY 1, 2",
        "date_rollup": f"SELECT CASE grouping(year, quarter, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' "
        f"WHEN 7 THEN 'year' ELSE 'all' END AS level, year, quarter, month, day, CAST(sum(popularity) AS DECIMAL(20,2)) AS popularity "
        f"FROM (SELECT CAST(year(load_date) AS INTEGER) AS year, CAST(quarter(load_date) AS INTEGER) AS quarter, "
        f"CAST(month(load_date) AS INTEGER) AS month, load_date AS day, popularity FROM ({fact}) f) x GROUP BY ROLLUP (year, quarter, month, day)",
        "popularity_previous": head + ", b AS (SELECT content_id, load_date, popularity FROM fact, L WHERE load_date < L.d), "
        "m AS (SELECT content_id, max(load_date) AS previous_date FROM b GROUP BY 1) "
        "SELECT m.content_id, m.previous_date, max(b.popularity) AS popularity_previous FROM m JOIN b ON b.content_id = m.content_id "
        "AND b.load_date = m.previous_date GROUP BY 1, 2",
        "type_rank_today": type_today,
        "type_rank_previous": type_prev,
        "type_rank_change": change,
        "hidden_gems_rank": head + ", gems AS (SELECT content_id, CAST(dense_rank() OVER (ORDER BY coalesce(vote_count, 0)) AS INTEGER) AS hidden_gems_rank "
        "FROM c WHERE average_rating >= 7) SELECT c.content_id, gems.hidden_gems_rank FROM c LEFT JOIN gems USING (content_id)",
        "genre_slice_totals": head + f", pairs AS (SELECT DISTINCT genre_name, content_id FROM ({g['bridge_genre']}) b), "
        "tp AS (SELECT content_id, sum(popularity) AS p FROM today GROUP BY 1), "
        "s AS (SELECT pairs.genre_name, count(DISTINCT pairs.content_id) AS total_content, CAST(sum(tp.p) AS DECIMAL(20,2)) AS popularity_today, "
        "CAST(sum(c.vote_count) AS BIGINT) AS total_votes FROM pairs LEFT JOIN tp USING (content_id) LEFT JOIN c USING (content_id) GROUP BY 1) "
        f"SELECT d.genre_name, CAST(coalesce(s.total_content, 0) AS BIGINT) AS total_content, s.popularity_today, s.total_votes "
        f"FROM ({g['dim_genre']}) d LEFT JOIN s ON d.genre_name IS NOT DISTINCT FROM s.genre_name",
        "conform_titles": head + f"SELECT content_id, content_type, primary_title, {VALID_DATE_SQL.format(x='release_date')} AS release_date, "
        "upper(original_language) AS original_language FROM c",
        "conform_credits": f"SELECT content_id, person_id, role_type, order_no, "
        f"list_aggr(list_transform(string_split(replace(role_type, '_', ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), 'string_agg', ' ') AS role_label, "
        f"array_to_string(character_names, ', ') AS characters_text FROM ({g['bridge_person']}) b",
        "release_countdown": release,
        "episode_labels": f"SELECT episode_key, content_id, season_number, type_display FROM ({labelled}) x",
        "episode_profile": f"SELECT episode_key, {DURATION_SQL.format(m='runtime_minutes')} AS runtime_display, type_display, "
        f"strftime({VALID_DATE_SQL.format(x='air_date')}, '%d-%m-%Y') AS air_date_label FROM ({labelled}) x",
        "season_order": f"SELECT season_key, content_id, name, CAST(row_number() OVER (PARTITION BY content_id ORDER BY season_number NULLS LAST, season_key) AS INTEGER) AS ordinal, "
        f"strftime({VALID_DATE_SQL.format(x='air_date')}, '%d-%m-%Y') AS air_date_label, "
        f"CASE WHEN length(overview) >= 300 THEN substr(overview, 1, 300) || '..' ELSE overview END AS overview_short FROM ({g['dim_season']}) s",
        "leaderboard": f"WITH t AS ({type_today}), ch AS ({change}), c AS ({g['dim_content']}) "
        "SELECT t.content_id, t.content_type, c.primary_title, t.type_rank_today, ch.type_rank_change, ch.movement_label "
        "FROM t JOIN c USING (content_id) LEFT JOIN ch USING (content_id) WHERE t.type_rank_today <= 10",
        "network_leaderboard": partner_sql("bridge_network", "dim_network", "network_id", "network_name", "network_rank"),
        "company_leaderboard": partner_sql("bridge_company", "dim_company", "company_id", "company_name", "company_rank"),
        "genre_trend": f"WITH fact AS ({fact}), pairs AS (SELECT DISTINCT content_id, genre_name FROM ({g['bridge_genre']}) b) "
        "SELECT f.load_date, p.genre_name, CAST(count(DISTINCT CASE WHEN NOT f.is_leaver THEN f.content_id END) AS BIGINT) AS titles, "
        "CAST(sum(f.popularity) AS DECIMAL(20,2)) AS popularity FROM fact f JOIN pairs p USING (content_id) GROUP BY 1, 2",
        "calendar_for": f"WITH c AS ({g['dim_content']}), r AS (SELECT {VALID_DATE_SQL.format(x='release_date')} AS d FROM c), "
        "span AS (SELECT min(d) AS lo, max(d) AS hi FROM r WHERE d IS NOT NULL), "
        "days AS (SELECT CAST(g.x AS DATE) AS date FROM span, generate_series(CAST(make_date(year(lo), 1, 1) AS TIMESTAMP), "
        "CAST(make_date(year(hi), 12, 31) AS TIMESTAMP), INTERVAL 1 DAY) g(x) WHERE lo IS NOT NULL) "
        "SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter_no, "
        "'Qtr ' || CAST(quarter(date) AS VARCHAR) AS quarter, CAST(month(date) AS INTEGER) AS month_no, monthname(date) AS month, "
        "CAST(day(date) AS INTEGER) AS day FROM days",
        "measure_cards": head + (
            ", t AS (SELECT sum(vote_count) AS v, sum(budget) AS b, sum(revenue) AS r, "
            "CASE WHEN sum(budget) <> 0 THEN (CAST(sum(coalesce(revenue, 0)) AS DOUBLE) - sum(budget)) / sum(budget) END AS roi FROM c) "
            f"SELECT strftime(L.d, '%d/%m/%Y') AS latest_label, {_COMPACT_SQL.format(v='t.v', p='')} AS votes_label, "
            f"{_COMPACT_SQL.format(v='t.b', p='$')} AS budget_label, {_COMPACT_SQL.format(v='t.r', p='$')} AS revenue_label, "
            "CAST(round(CAST(t.roi AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR AS roi_label, "
            "CASE WHEN t.roi IS NULL THEN NULL ELSE (CASE WHEN round(CAST(t.roi * 100 AS DECIMAL(38,10)), 1) < 0 THEN '-' ELSE '' END) || '%' || "
            "CAST(abs(CAST(round(CAST(t.roi * 100 AS DECIMAL(38,10)), 1) AS DECIMAL(38,1))) AS VARCHAR) END AS roi_pct_label FROM t, L"),
        "overall_top": head + "SELECT t.content_id, c.content_type, c.primary_title, t.rank, t.rank_change, "
        "CASE WHEN t.rank_change < 0 THEN '+' || CAST(-t.rank_change AS VARCHAR) WHEN t.rank_change > 0 THEN '-' || CAST(t.rank_change AS VARCHAR) ELSE '' END AS movement_label "
        "FROM (SELECT * FROM today WHERE rank IS NOT NULL ORDER BY rank, content_id LIMIT 10) t LEFT JOIN c USING (content_id)",
        "title_details": f"WITH fact AS ({fact}), c AS ({g['dim_content']}), s AS ({g['dim_season']}), e AS ({g['dim_episode']}) "
        "SELECT c.content_id, c.primary_title, s.season_key, s.season_number, s.name AS season_name, e.episode_key, e.episode_number, "
        "e.primary_title AS episode_title FROM c LEFT JOIN s ON s.content_id = c.content_id LEFT JOIN e ON e.season_key = s.season_key "
        "WHERE c.content_id IN (SELECT content_id FROM fact WHERE rank = 1 AND load_date = (SELECT max(load_date) FROM fact))",
        "with_calendar": f"SELECT f.load_date, f.content_id, CASE WHEN f.load_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN CAST(year(f.load_date) AS INTEGER) END AS year, "
        "CASE WHEN f.load_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN monthname(f.load_date) END AS month_name, "
        f"CASE WHEN f.load_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31' THEN CAST(dayofweek(f.load_date) + 1 AS INTEGER) END AS weekday FROM ({fact}) f",
    }
    out["content_profile"] = profile_sql.replace("{top_cast}", out["top_cast"])
    return out
