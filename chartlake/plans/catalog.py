"""Named queries over a folder of raw tables.

Each function takes ``(spark, root)``, where ``root`` holds the raw inputs as
``{name}.parquet`` (``chart_pulls``, ``id_links``, ``popularity_pulls``, ``title_docs``,
``detail_docs``, ``season_docs``, ``fetch_responses``), and returns a lazy DataFrame.
Jobs that write tables put them under a fresh folder of the session's checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.operators import calendar as cal
from chartlake.operators import audit, breakdown, chart, documents, grouped, history, measures, profile, ranking, sketches
from chartlake.operators import popularity as pop
from chartlake.plans import fact, jobs, model
from chartlake.session import scratch_path
from chartlake.sources import fetch, payloads
from chartlake.sources.tables import read_raw, read_table


# ---------------------------------------------------------------- popularity and ranks

def landed_popularity(spark: SparkSession, root: str) -> DataFrame:
    """The good popularity readings, typed, without writing them."""
    return pop.land_popularity(read_raw(spark, root, "popularity_pulls"))


def daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One reading per title per chart day."""
    return pop.daily_snapshot(landed_popularity(spark, root)).select("load_date", "id", "type", "popularity")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of the latest chart day in the data."""
    return pop.latest_snapshot(daily_snapshot(spark, root))


def approx_daily_titles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct titles per chart day."""
    return pop.approx_daily_titles(landed_popularity(spark, root))


def landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality report of the popularity landings per landing day."""
    return pop.landing_quality(read_raw(spark, root, "popularity_pulls"))


def rank_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How much each title's rank swings from one chart day to the next."""
    return ranking.rank_volatility(rank_history(spark, root))


def daily_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each chart day's titles ranked 1..N by rounded popularity."""
    return ranking.daily_rank(daily_snapshot(spark, root))


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """The popularity fact for every chart day."""
    return ranking.rank_history(daily_rank(spark, root))


def chart_stays(spark: SparkSession, root: str) -> DataFrame:
    """Every title's stays on the chart with their length and best rank."""
    return ranking.chart_stays(daily_rank(spark, root))


def _latest_day(spark: SparkSession, root: str) -> tuple[DataFrame, _dt.date, set[_dt.date]]:
    """The landed readings, their latest day and all their days."""
    landed = landed_popularity(spark, root)
    days = ranking.chart_days(landed)
    return landed, max(days, default=_dt.date(1970, 1, 1)), days


def previous_day(spark: SparkSession, root: str) -> DataFrame:
    """The fact's ranks of the calendar day before the latest chart day."""
    return ranking.ranks_before(*_latest_day(spark, root)).select("content_id", "prev_rank")


def rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Active rows of the latest day compared with the day before."""
    landed, day, days = _latest_day(spark, root)
    return ranking.rank_movement(ranking.ranks_on(landed, day), ranking.ranks_before(landed, day, days), F.lit(day))


def leavers(spark: SparkSession, root: str) -> DataFrame:
    """Leaver rows of the latest day."""
    landed, day, days = _latest_day(spark, root)
    return ranking.leavers(landed, ranking.ranks_before(landed, day, days), F.lit(day))


def fact_for_day(spark: SparkSession, root: str) -> DataFrame:
    """The latest day's complete fact partition, against the previous day's fact."""
    landed, day, _ = _latest_day(spark, root)
    return ranking.fact_of_day(landed, day)


def chart_movers_latest(spark: SparkSession, root: str) -> DataFrame:
    """Who rose, fell, held, joined and left on the latest chart day.

    Only the latest day's fact is built, not the whole history.
    """
    return ranking.chart_movers(fact_for_day(spark, root), single_day=True)


# ---------------------------------------------------------------- chart pages and ids

def chart_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every chart page parsed into one row per list entry."""
    return chart.chart_entries(read_raw(spark, root, "chart_pulls"))


def map_external_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every chart entry with its secondary id."""
    entries, links = model.chart_inputs(spark, root)
    return chart.map_external_ids(entries, links)


def content_ids(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct charted title: the input of enrichment."""
    entries, links = model.chart_inputs(spark, root)
    return chart.content_ids(entries, links)


def validate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Content ids marked valid or rejected."""
    return chart.validate_ids(content_ids(spark, root))


def current_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The current document of every title, secondary id and season key."""
    return payloads.current_payloads(model.all_fetches(spark, root))


# ---------------------------------------------------------------- enrichment staging

def _docs(spark: SparkSession, root: str):
    return model.inputs_from_raw(spark, root)


def _staging(spark: SparkSession, root: str) -> model.Staging:
    return model.built_model(spark, root).staging


def content_detail(spark: SparkSession, root: str) -> DataFrame:
    """The 19-column title row of every enriched title."""
    return _staging(spark, root).content_detail


def extract_companies(spark: SparkSession, root: str) -> DataFrame:
    """Production companies of every enriched title, one row per item, with logo URLs."""
    return _staging(spark, root).content_production


def extract_networks(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasting networks of every enriched title, one row per item, with logo URLs."""
    return _staging(spark, root).content_network


def extract_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre names of every enriched title, one row per element, exactly as given."""
    return _staging(spark, root).content_genre


def extract_interests(spark: SparkSession, root: str) -> DataFrame:
    """Interest (sub-genre) names of every enriched title, one row per element."""
    return _staging(spark, root).content_interest


def extract_directors(spark: SparkSession, root: str) -> DataFrame:
    """Director credits of every enriched title."""
    return documents.extract_directors(_docs(spark, root).docs)


def extract_cast(spark: SparkSession, root: str) -> DataFrame:
    """Cast and crew credits of every enriched title with role, characters and billing order."""
    return documents.extract_cast(_docs(spark, root).docs)


def extract_creators(spark: SparkSession, root: str) -> DataFrame:
    """Series creator credits of every enriched title."""
    return documents.extract_creators(_docs(spark, root).docs)


def extract_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Seasons of every enriched series, specials included."""
    return _staging(spark, root).content_season


def extract_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of every extracted season, from the season's current document."""
    inp = _docs(spark, root)
    return documents.extract_episodes(documents.extract_seasons(inp.docs), inp.current["season"])


def match_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Season-document episodes completed from the first matching primary-document episode."""
    return _staging(spark, root).content_episode


def union_credits(spark: SparkSession, root: str) -> DataFrame:
    """Director, cast and creator credits in one person staging table."""
    return _staging(spark, root).content_person


def enrichment_errors(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment error table: rejected ids, empty or failed and malformed documents."""
    return _staging(spark, root).content_error


# ---------------------------------------------------------------- star schema

def _gold(spark: SparkSession, root: str):
    return model.built_model(spark, root).tables


def dim_content(spark: SparkSession, root: str) -> DataFrame:
    """Title dimension, one row per content id."""
    return _gold(spark, root)["dim_content"]


def dim_person(spark: SparkSession, root: str) -> DataFrame:
    """Person dimension, one row per person id across all roles."""
    return _gold(spark, root)["dim_person"]


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """Genre dimension: distinct genre names."""
    return _gold(spark, root)["dim_genre"]


def dim_interest(spark: SparkSession, root: str) -> DataFrame:
    """Interest dimension: distinct interest names."""
    return _gold(spark, root)["dim_interest"]


def dim_company(spark: SparkSession, root: str) -> DataFrame:
    """Production company dimension, one row per company id."""
    return _gold(spark, root)["dim_company"]


def dim_network(spark: SparkSession, root: str) -> DataFrame:
    """Network dimension, one row per network id."""
    return _gold(spark, root)["dim_network"]


def dim_season(spark: SparkSession, root: str) -> DataFrame:
    """Season dimension with season keys."""
    return _gold(spark, root)["dim_season"]


def dim_episode(spark: SparkSession, root: str) -> DataFrame:
    """Episode dimension with season and episode keys."""
    return _gold(spark, root)["dim_episode"]


def bridge_genre(spark: SparkSession, root: str) -> DataFrame:
    """Title-genre bridge without orphans."""
    return _gold(spark, root)["bridge_genre"]


def bridge_company(spark: SparkSession, root: str) -> DataFrame:
    """Title-company bridge without orphans."""
    return _gold(spark, root)["bridge_company"]


def bridge_interest(spark: SparkSession, root: str) -> DataFrame:
    """Title-interest bridge without orphans."""
    return _gold(spark, root)["bridge_interest"]


def bridge_network(spark: SparkSession, root: str) -> DataFrame:
    """Title-network bridge without orphans."""
    return _gold(spark, root)["bridge_network"]


def bridge_person(spark: SparkSession, root: str) -> DataFrame:
    """Title-person bridge: distinct credits, so one person may hold several roles."""
    return _gold(spark, root)["bridge_person"]


# ---------------------------------------------------------------- model measures

def _model(spark: SparkSession, root: str) -> model.Model:
    return model.built_model(spark, root)


def _measure(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(_model(spark, root))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run




def latest_date(spark: SparkSession, root: str) -> DataFrame:
    """The latest chart day, which popularity readings alone tell."""
    return pop.land_popularity(read_raw(spark, root, "popularity_pulls")).agg(F.max("load_date").alias("latest_date"))


popularity_today = _measure(measures.popularity_today)
rank_today = _measure(measures.rank_today)
rank_change_today = _measure(measures.rank_change_today)
max_popularity_today = _measure(measures.max_popularity_today)
min_popularity_today = _measure(measures.min_popularity_today)
total_content = _measure(measures.total_content)
title_totals = _measure(measures.title_totals)
roi = _measure(measures.roi)
quick_watch = _measure(measures.quick_watch)
binge_worthy = _measure(measures.binge_worthy)
global_reach = _measure(measures.global_reach)
oncoming = _measure(measures.oncoming)
risers = _measure(measures.risers)
series_runtime = _measure(measures.series_runtime)
avg_episode_runtime = _measure(measures.avg_episode_runtime)
avg_series_score = _measure(measures.avg_series_score)
episode_votes = _measure(measures.episode_votes)
air_date_range = _measure(measures.air_date_range)
network_count = _measure(measures.network_count)
company_count = _measure(measures.company_count)
typewise_score = _measure(measures.typewise_score)
genre_list = _measure(measures.genre_list)
interest_list = _measure(measures.interest_list)
top_cast = _measure(measures.top_cast)
top_networks = _measure(measures.top_networks)
top_companies = _measure(measures.top_companies)
popularity_trend = _measure(measures.popularity_trend)
date_rollup = _measure(measures.date_rollup)
popularity_previous = _measure(measures.popularity_previous)
type_rank_today = _measure(measures.type_rank_today)
type_rank_previous = _measure(measures.type_rank_previous)
type_rank_change = _measure(measures.type_rank_change)
hidden_gems_rank = _measure(measures.hidden_gems_rank)
genre_slice_totals = _measure(measures.genre_slice_totals)
conform_titles = _measure(profile.conform_titles)
conform_credits = _measure(profile.conform_credits)
release_countdown = _measure(profile.release_countdown)
episode_labels = _measure(profile.episode_labels)
episode_profile = _measure(profile.episode_profile)
season_order = _measure(profile.season_order)
content_profile = _measure(profile.content_profile)
leaderboard = _measure(profile.leaderboard)
measure_cards = _measure(profile.measure_cards)
label_positions = _measure(profile.label_positions)
measure_breakdown = _measure(breakdown.measure_breakdown)
overall_top = _measure(profile.overall_top)
genre_trend = _measure(measures.genre_trend)
network_leaderboard = _measure(measures.network_leaderboard)
company_leaderboard = _measure(measures.company_leaderboard)

def title_details(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Drill-through rows of the chosen titles, their seasons and episodes.

    Without ``ids`` it drills into the title ranked first on the latest chart day.
    """
    m = _model(spark, root)
    if ids is None:
        top = m.fact.filter((F.col("load_date") == m.latest()) & (F.col("rank") == 1)).select("content_id")
        ids = [r.content_id for r in top.collect()]
    return profile.title_details(m, list(ids))


def calendar_for(spark: SparkSession, root: str) -> DataFrame:
    """A calendar of the whole years covering the titles' release dates."""
    titles = profile.conform_titles(_model(spark, root))
    return cal.calendar_for(titles, "release_date")


def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with the calendar's year, month name and weekday."""
    rows = model.fact_from_raw(spark, root)
    out = cal.with_calendar(rows, "load_date", cal.calendar(spark), ["year", "month_name", "weekday"])
    return out.select("load_date", "content_id", "year", "month_name", "weekday")


# ---------------------------------------------------------------- jobs over a scratch folder
#
# These run the batch jobs end to end over the raw tables and write under a fresh
# folder of the session's checkpoint folder, returning what the job wrote.

def land_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Landing job for popularity readings; returns the landed rows."""
    out = scratch_path(spark, "landed-popularity")
    jobs.land_popularity(spark, root, out, out + "-quarantine")
    return jobs.read_landed_popularity(spark, out).select("load_date", "id", "type", "secondary_id", "popularity")


def land_content_ids(spark: SparkSession, root: str) -> DataFrame:
    """Landing job for chart pages; returns the landed content-id rows."""
    out = scratch_path(spark, "landed-content-ids")
    jobs.land_content_ids(spark, root, out, errors_path=out + "-errors")
    return read_table(spark, out, "id STRING, type STRING, secondary_id STRING, chart_date DATE").select("chart_date", "id", "type", "secondary_id")


def enrich_titles(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment job; returns the written title rows."""
    staging = scratch_path(spark, "staging")
    jobs.enrich_titles(spark, root, staging)
    return jobs.detail_summary(spark, staging)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment then gold build; returns each written table's row count."""
    staging = scratch_path(spark, "staging")
    gold = scratch_path(spark, "gold")
    jobs.enrich_titles(spark, root, staging)
    return jobs.build_star_schema(spark, staging, gold)


def build_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact job for the latest day, after the earlier days' runs wrote their partitions."""
    fact_path = scratch_path(spark, "fact")
    history = model.fact_from_raw(spark, root)
    jobs.write_fact_history(spark, history.filter(F.col("load_date") < history.agg(F.max("load_date")).scalar()), fact_path)
    return jobs.build_daily_fact(spark, root, fact_path)


def restate_fact_from_day(spark: SparkSession, root: str, late_window_days: int = 10) -> DataFrame:
    """Late-data restatement: the fact known before the last few days of landings is
    restated from the first chart day those later landings touch."""
    fact_path = scratch_path(spark, "fact")
    pulls = read_raw(spark, root, "popularity_pulls")
    cutoff = pulls.agg(F.max("ingested_at")).first()[0] - _dt.timedelta(days=late_window_days)
    early = pop.land_popularity(pulls.filter(F.col("ingested_at") <= F.lit(cutoff)))
    stale = ranking.rank_history(ranking.daily_rank(pop.daily_snapshot(early)))
    jobs.write_fact_history(spark, stale, fact_path)
    late = pop.land_popularity(pulls.filter(F.col("ingested_at") > F.lit(cutoff)))
    from_day = late.agg(F.min("load_date")).first()[0]
    if from_day is None:
        return jobs.read_fact(spark, fact_path).limit(0)
    return jobs.restate_fact_from_day(spark, root, fact_path, from_day)


def catch_up_fact(spark: SparkSession, root: str, since: _dt.datetime | None = None) -> DataFrame:
    """Fact rows that readings landed after ``since`` add or change, in a fact that took in the earlier ones.

    By default ``since`` is a week before the latest landing.
    """
    pulls = read_raw(spark, root, "popularity_pulls")
    if since is None:
        since = (pulls.agg(F.max("ingested_at")).first()[0] or _dt.datetime.min) - _dt.timedelta(days=7)
    out = scratch_path(spark, "caught-up-fact")
    paths = f"{out}/fact", f"{out}/record", f"{out}/changes"
    fact.catch_up_fact(spark, pop.land_popularity(pulls.filter(F.col("ingested_at") <= F.lit(since))), *paths)
    return fact.catch_up_fact(spark, pop.land_popularity(pulls), *paths)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run into a fresh folder; returns every written table's row count."""
    return jobs.daily_run(spark, root, scratch_path(spark, "daily-run"))


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily jobs, expose the fourteen gold tables as views and list them with row counts."""
    out = scratch_path(spark, "daily-run")
    jobs.daily_run(spark, root, out)
    m = model.load_model(spark, out + "/gold", out + "/fact_popularity")
    m.register()
    return jobs.model_inventory(spark, m)


def fetch_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Status, document and attempts of every charted title's lookup at both sources, from the recorded answers."""
    ids = content_ids(spark, root)
    keys = ids.select(F.lit("primary").alias("source"), F.col("id").alias("key")).unionByName(
        ids.select(F.lit("secondary").alias("source"), F.col("secondary_id").alias("key"))
    )
    return fetch.recorded_lookups(keys.filter("key IS NOT NULL"), read_raw(spark, root, "fetch_responses"))


def popularity_snapshot(spark: SparkSession, root: str, run_ts: str = "2026-09-01 06:00:00") -> DataFrame:
    """Lands the popularity of every charted title as looked up in one run at ``run_ts``; returns the readings."""
    ids = content_ids(spark, root).filter("secondary_id IS NOT NULL")
    keys = ids.select(F.lit("secondary").alias("source"), F.col("secondary_id").alias("key"))
    lookups = fetch.recorded_lookups(keys, read_raw(spark, root, "fetch_responses"))
    out = scratch_path(spark, "popularity-snapshot")
    jobs.land_popularity_snapshot(ids, lookups, run_ts, out, out + "-errors")
    return spark.read.parquet(out).select("id", "type", "secondary_id", "popularity", "loaded_at")


def land_raw_lists(spark: SparkSession, root: str) -> DataFrame:
    """Lands each day's most-popular lists as raw records; returns them."""
    out = scratch_path(spark, "raw-lists")
    jobs.land_raw_lists(spark, root, out)
    return spark.read.parquet(out)


def title_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a title's changing facts across its re-fetched documents."""
    return history.title_history(read_raw(spark, root, "title_docs"))


def votes_with_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched vote count and rating beside the title's popularity at that moment."""
    return history.votes_with_popularity(read_raw(spark, root, "title_docs"), read_raw(spark, root, "popularity_pulls"))


def titles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of different ranked titles per day, month and year, in total and per genre, from stored sketches."""
    m, out = _model(spark, root), scratch_path(spark, "title-sketches")
    jobs.store_daily_sketches(m.fact.filter("NOT is_leaver"), m.bridge_genre, out)
    return sketches.titles_by_period(read_table(spark, out, sketches.SKETCHES))


def measures_by_group(spark: SparkSession, root: str) -> DataFrame:
    """The model's measures in total, by type, by genre and by both, each title counted once per group."""
    by = {"all": [], "type": ["content_type"], "genre": ["genre_name"], "type+genre": ["content_type", "genre_name"]}
    return grouped.measures_by(_model(spark, root), by)


def replay_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every past day's titles as that day's run would have stored them."""
    out = scratch_path(spark, "replayed-runs")
    jobs.replay_runs(spark, root, out)
    return read_table(spark, out, schemas.RUN_TITLES)


def check_model(spark: SparkSession, root: str) -> DataFrame:
    """Missing, unmatched and repeated keys of the reporting model's relationships."""
    return jobs.check_model(_model(spark, root), scratch_path(spark, "unmatched-keys"))


def document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the fetched documents carry, to notice changes at the sources."""
    return audit.document_fields(model.all_fetches(spark, root))


def run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many of each chart day's titles were linked, enriched and given a reading."""
    entries, links = model.chart_inputs(spark, root)
    return audit.run_coverage(chart.daily_content_ids(entries, links), dim_content(spark, root), daily_snapshot(spark, root))


def slice_model(spark: SparkSession, root: str, genres=("Drama", "Comedy", "Crime"), days: int = 30) -> DataFrame:
    """Rows left in each table of the model when a report shows some genres and the latest ``days`` days."""
    m = _model(spark, root)
    latest = measures.latest_date(m).first()[0]
    dates = [] if latest is None else (latest - _dt.timedelta(days=days - 1), latest)
    return jobs.table_counts(model.slice_model(m, genres=list(genres), dates=dates))


def upsert_dimensions(spark: SparkSession, root: str, since: str = "2026-08-01 00:00:00") -> DataFrame:
    """Dimensions built from documents fetched up to ``since``, then merged with the later fetches.

    Both builds stamp titles with the same run time (the latest fetch), so the merged
    tables equal a full rebuild. Returns the merged title dimension.
    """
    run_ts = model.all_fetches(spark, root).agg(F.max("fetched_at")).first()[0]
    stored = scratch_path(spark, "stored-gold")
    jobs.enrich_titles(spark, root, f"{stored}/staging", run_ts, fetched_until=since)
    jobs.build_star_schema(spark, f"{stored}/staging", f"{stored}/gold")
    return jobs.upsert_dimensions(spark, root, stored, since, scratch_path(spark, "merged-gold"), run_ts)
