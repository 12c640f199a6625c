"""Batch jobs that read, transform and write tables.

Each job takes explicit paths, overwrites what it owns and reports what it wrote.
Writes are the lineage cuts: a later stage reads the written table rather than
recomputing its inputs, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import utc_date
from chartlake.operators import chart, documents, history, integrity, popularity, ranking, sketches, star
from chartlake.plans import model
from chartlake.plans.fact import catch_up_fact, read_fact
from chartlake.sources import ingest
from chartlake.sources.tables import (
    read_raw,
    read_table,
    replace_days,
    table_path,
    write_overwrite,
    write_partitions,
)


@dataclass
class WriteReport:
    """Where a job wrote and how many rows."""

    location: str
    rows: int
    rejected: int = 0


def _write_many(tables: dict[str, DataFrame], root: str, parallel: int = 4) -> dict[str, int]:
    """Overwrite several independent tables under ``root``, as concurrent Spark jobs.

    Each table is its own job; running a few at once keeps executors busy when
    single tables are small. Returns each table's written row count.
    """
    def one(item):
        name, df = item
        path = table_path(root, name)
        return name, _observed_write(df, name, lambda d, o: write_overwrite(d, path, o))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(pool.map(one, tables.items()))


def _observed_write(df: DataFrame, name: str, writer) -> int:
    """Run ``writer(df, observation)`` and return the number of rows it wrote."""
    obs = Observation(name)
    writer(df, obs)
    return int(obs.get.get("rows", 0))


# ---------------------------------------------------------------- landing

def land_popularity(spark: SparkSession, raw_root: str, out_path: str, quarantine_path: str | None = None) -> WriteReport:
    """Validate and type popularity pulls, writing good rows under their chart day.

    Only the days present in the input are replaced. Bad rows (no id, unparsable
    ``loaded_at``) go to the quarantine table, under the day they landed.
    """
    pulls = read_raw(spark, raw_root, "popularity_pulls")
    good = popularity.land_popularity(pulls)
    rows = _observed_write(good, "landed", lambda d, o: write_partitions(d, out_path, "load_date", o))
    bad = 0
    if quarantine_path:
        landed_on = utc_date("ingested_at")
        covered = [r[0] for r in pulls.select(landed_on).distinct().collect()]
        bad = replace_days(popularity.quarantined_popularity(pulls).withColumn("landed_on", landed_on), quarantine_path, "landed_on", covered)
    return WriteReport(out_path, rows, bad)


def land_content_ids(spark: SparkSession, raw_root: str, out_path: str, days: list | None = None,
                     errors_path: str | None = None, quarantine_path: str | None = None) -> WriteReport:
    """Turn chart pages into raw content-id rows per chart day and write them by day.

    ``days`` restricts the run to some chart days; a requested day without any page
    is an error rather than an empty write, one without a readable page has no rows.
    Rerunning replaces every day that has a page, also where it now has nothing to store,
    and no other day. Entries without an id go to ``errors_path``; pages whose body is not a
    JSON array go to ``quarantine_path``, both by chart day.
    """
    pages = read_raw(spark, raw_root, "chart_pulls")
    page_day = utc_date("fetched_at")
    wanted = [_dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days or []]
    if wanted:
        pages = pages.filter(page_day.isin(wanted))
    covered = [r[0] for r in pages.select(page_day).distinct().collect()]
    missing = sorted(set(wanted) - set(covered))
    if missing:
        raise ValueError(f"no chart records for requested days: {missing}")
    if quarantine_path:
        replace_days(chart.quarantined_pages(pages).withColumn("chart_date", page_day), quarantine_path, "chart_date", covered)
    entries = chart.chart_entries(pages)
    links = read_raw(spark, raw_root, "id_links")
    rows = replace_days(chart.daily_content_ids(entries, links), out_path, "chart_date", covered)
    rejected = 0
    if errors_path:
        rejected = replace_days(chart.rejected_entries(entries), errors_path, "chart_date", covered)
    return WriteReport(out_path, rows, rejected)


def _replace_raw(df: DataFrame, path: str, what: str) -> WriteReport:
    """Replace a whole raw table; without any row it fails and leaves the old table."""
    rows = df.checkpoint(eager=True)
    if rows.isEmpty():
        raise ValueError(f"no {what} to land")
    return WriteReport(path, _observed_write(rows, "raw", lambda d, o: write_overwrite(d, path, o)))


def land_raw_lists(spark: SparkSession, raw_root: str, out_path: str) -> WriteReport:
    """Replace the raw table of most-popular lists with the records of all chart pages."""
    return _replace_raw(chart.raw_lists(read_raw(spark, raw_root, "chart_pulls")), out_path, "chart records")


def convert_json_files(spark: SparkSession, source, schema: str, out_path: str) -> WriteReport:
    """Replace a raw table with the records of JSON files, lists inside a file's list flattened one level.

    Without any record, or with a file that is no valid JSON, it fails and leaves the old table.
    """
    return _replace_raw(ingest.json_file_records(spark, source, schema), out_path, "records")


def store_daily_sketches(ranked: DataFrame, genres: DataFrame, out_path: str) -> None:
    """Add or replace the sketches of the days in ``ranked``; those of other days are neither read nor changed."""
    write_partitions(sketches.daily_sketches(ranked, genres), out_path, "load_date")


def land_popularity_snapshot(ids: DataFrame, lookups: DataFrame, run_ts, out_path: str, errors_path: str) -> WriteReport:
    """Replace the raw readings with those of one run's lookups.

    Titles whose lookup failed are written to ``errors_path``; a title that the source
    doesn't know (404) is no failure.
    """
    failed = ids.join(lookups.filter("status IS NULL OR status NOT IN (200, 404)").select(
        F.col("key").alias("secondary_id"), "status", "attempts"), "secondary_id")
    rejected = _observed_write(failed, "failed", lambda d, o: write_overwrite(d, errors_path, o))
    report = _replace_raw(chart.popularity_snapshot(ids, lookups, run_ts), out_path, "popularity readings")
    return WriteReport(report.location, report.rows, rejected)


# ---------------------------------------------------------------- enrichment

def enrich_titles(spark: SparkSession, raw_root: str, staging_root: str, run_ts=None, fetched_until=None) -> dict[str, int]:
    """Write the nine staging tables from content ids and fetched documents.

    Documents are parsed once: the titles with their parsed documents are written to the
    session's checkpoint folder and every staging table is derived from them. Every table is
    overwritten on every run, also when empty. Returns row counts per table.
    """
    inp = model.stored_inputs(spark, model.inputs_from_raw(spark, raw_root, fetched_until))
    return _write_many(model.staging_from_inputs(inp, run_ts).tables(), staging_root)


def detail_summary(spark: SparkSession, staging_root: str) -> DataFrame:
    """The enriched titles as written: id, type, title, rating, budget and revenue."""
    detail = read_table(spark, table_path(staging_root, "content_detail"), schemas.CONTENT_DETAIL)
    return detail.select("content_id", "content_type", "primary_title", "average_rating", "budget", "revenue")


# ---------------------------------------------------------------- gold build

DIMENSIONS = ["dim_content", "dim_person", "dim_genre", "dim_episode", "dim_season", "dim_company", "dim_interest", "dim_network"]
BRIDGES = ["bridge_genre", "bridge_person", "bridge_company", "bridge_interest", "bridge_network"]


def build_star_schema(spark: SparkSession, staging_root: str, gold_root: str) -> DataFrame:
    """Write eight dimensions, then five bridges from the written dimensions; report row counts.

    Optional staging inputs that are absent give empty tables. Every table is fully
    overwritten.
    """
    stg = model.read_staging(spark, staging_root)
    gold = model.gold_tables(stg)
    written = _write_many({name: gold[name] for name in DIMENSIONS}, gold_root)
    counts = [(name, written[name]) for name in DIMENSIONS]
    dims = {name: read_table(spark, table_path(gold_root, name), schemas.GOLD[name]) for name in DIMENSIONS}
    bridges = {
        "bridge_genre": star.bridge_genre(stg.content_genre, dims["dim_content"], dims["dim_genre"]),
        "bridge_person": star.bridge_person(stg.content_person, dims["dim_content"], dims["dim_person"]),
        "bridge_company": star.bridge_company(stg.content_production, dims["dim_content"], dims["dim_company"]),
        "bridge_interest": star.bridge_interest(stg.content_interest, dims["dim_content"], dims["dim_interest"]),
        "bridge_network": star.bridge_network(stg.content_network, dims["dim_content"], dims["dim_network"]),
    }
    written = _write_many(bridges, gold_root)
    counts.extend((name, written[name]) for name in BRIDGES)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- the fact

def build_daily_fact(spark: SparkSession, raw_root: str, fact_path: str) -> DataFrame:
    """Rank the latest snapshot, compare with the stored previous day, replace that day's partition.

    Reads the raw popularity pulls; ``daily_fact_from_landed`` does the same from the
    landed table, where the day's readings are one partition.
    """
    landed = popularity.land_popularity(read_raw(spark, raw_root, "popularity_pulls"))
    return daily_fact_from_landed(spark, landed, fact_path)


LANDED_POPULARITY = "id STRING, type STRING, secondary_id STRING, popularity DECIMAL(10,2), load_date DATE"


def read_landed_popularity(spark: SparkSession, landed_path: str) -> DataFrame:
    """The landed readings, partitioned by ``load_date``."""
    return read_table(spark, landed_path, LANDED_POPULARITY)


def daily_fact_from_landed(spark: SparkSession, landed: DataFrame, fact_path: str) -> DataFrame:
    """The daily fact job over landed readings.

    The latest day is taken from the data and collected as one scalar, so both the
    landed readings and the stored fact are read with literal partition filters
    (one partition each), and only the latest partition is written; a rerun writes
    the same rows.
    """
    latest = landed.agg(F.max("load_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schemas.FACT)
    day = F.lit(latest).cast("date")
    today = popularity.daily_snapshot(landed.filter(F.col("load_date") == day))
    ranked = ranking.daily_rank(today)
    stored = read_fact(spark, fact_path).filter(F.col("load_date") == F.lit(latest - _dt.timedelta(days=1)))
    rows = ranking.fact_for_day(today, ranked, stored, day)
    write_partitions(rows, fact_path, "load_date")
    return read_fact(spark, fact_path).filter(F.col("load_date") == F.lit(latest))


def write_fact_history(spark: SparkSession, fact: DataFrame, fact_path: str) -> None:
    """Write whole fact days (dynamic overwrite of the days present)."""
    write_partitions(fact.select(*schemas.FACT_COLUMNS), fact_path, "load_date")


def restate_fact_from_day(spark: SparkSession, raw_root: str, fact_path: str, from_day) -> DataFrame:
    """Recompute and rewrite the fact from ``from_day`` on, leaving earlier days untouched.

    The stored fact of ``from_day - 1`` seeds the history, so only snapshots from
    ``from_day`` on are ranked. Every day from ``from_day`` on is rewritten with
    dynamic partition overwrite; the seed day is only read, so a rerun after a stop
    gives the same table.
    """
    landed = popularity.land_popularity(read_raw(spark, raw_root, "popularity_pulls"))
    return restate_fact(spark, landed, fact_path, from_day)


def restate_fact(spark: SparkSession, landed: DataFrame, fact_path: str, from_day) -> DataFrame:
    """``restate_fact_from_day`` over already landed readings (``land_popularity`` rows)."""
    from_day = _dt.date.fromisoformat(from_day) if isinstance(from_day, str) else from_day
    snap = popularity.daily_snapshot(landed.filter(F.col("load_date") >= F.lit(from_day)))
    seed = read_fact(spark, fact_path).filter(F.col("load_date") == F.lit(from_day - _dt.timedelta(days=1)))
    # The ranked snapshot is read twice (day runs and rows); checkpointing it scans
    # the readings once and keeps the plan's lineage short.
    ranked = ranking.daily_rank(snap).checkpoint(eager=True)
    rows = ranking.rank_history(ranked, seed=seed)
    write_partitions(rows, fact_path, "load_date")
    return read_fact(spark, fact_path).filter(F.col("load_date") >= F.lit(from_day))


# ---------------------------------------------------------------- the whole run

def daily_run(spark: SparkSession, raw_root: str, out_root: str, run_ts=None) -> DataFrame:
    """Land lists and pulls, enrich, build the star schema and the fact, and expose the model.

    Writes ``landed_content_ids``, ``landed_popularity``, ``staging/``, ``gold/`` and
    ``fact_popularity`` under ``out_root``; returns each written table's row count.
    The fact takes in all readings that an earlier run didn't have, and the gold tables become temporary views.
    """
    reports = []
    ids = land_content_ids(spark, raw_root, table_path(out_root, "landed_content_ids"),
                           errors_path=table_path(out_root, "rejected_chart_entries"),
                           quarantine_path=table_path(out_root, "quarantined_chart_pages"))
    reports.append(("landed_content_ids", ids.rows))
    pulls = land_popularity(spark, raw_root, table_path(out_root, "landed_popularity"),
                            table_path(out_root, "quarantined_popularity"))
    reports.append(("landed_popularity", pulls.rows))
    staging = f"{out_root}/staging"
    for name, n in enrich_titles(spark, raw_root, staging, run_ts).items():
        reports.append((name, n))
    gold = build_star_schema(spark, staging, f"{out_root}/gold")
    reports.extend((r["table_name"], r["row_count"]) for r in gold.collect())
    landed = read_landed_popularity(spark, table_path(out_root, "landed_popularity"))
    catch_up_fact(spark, landed, f"{out_root}/fact_popularity", f"{out_root}/fact_record", f"{out_root}/fact_changes")
    model.load_model(spark, f"{out_root}/gold", f"{out_root}/fact_popularity").register()
    reports.append(("fact_popularity", read_fact(spark, f"{out_root}/fact_popularity").count()))
    return spark.createDataFrame(reports, "table_name string, row_count bigint")


def replay_runs(spark: SparkSession, raw_root: str, out_path: str, days: list[_dt.date] | None = None) -> WriteReport:
    """Write the titles of past runs, as each run would have stored them, under their ``run_date``.

    ``days`` replays some days alone; the others stay as they are.
    """
    entries, links = model.chart_inputs(spark, raw_root)
    listed = chart.daily_content_ids(entries, links)
    if days is not None:
        listed = listed.filter(F.col("chart_date").isin(days))
    covered = days if days is not None else [r[0] for r in entries.select("chart_date").distinct().collect()]
    titles = history.titles_of_runs(listed, read_raw(spark, raw_root, "title_docs"), read_raw(spark, raw_root, "detail_docs"))
    return WriteReport(out_path, replace_days(titles, out_path, "run_date", covered))


def check_model(m: model.Model, unmatched_path: str) -> DataFrame:
    """Counts of missing, unmatched and repeated keys per relationship; the unmatched keys are written to a table."""
    usage = integrity.key_usage(m).checkpoint()
    write_overwrite(integrity.unmatched_keys(usage), unmatched_path)
    return integrity.relationship_report(usage)


def model_inventory(spark: SparkSession, m) -> DataFrame:
    """Every registered model table with its row count, through SQL over the views."""
    parts = [f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in m.tables]
    return spark.sql(" UNION ALL ".join(parts))


def table_counts(m) -> DataFrame:
    """Every table of a model with its row count, as one query."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in m.tables.items()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- incremental merge

STAGING_KEYS = {
    "content_detail": "content_id", "content_person": "content_id", "content_production": "content_id",
    "content_network": "content_id", "content_genre": "content_id", "content_interest": "content_id",
    "content_season": "content_id", "content_episode": "content_id", "content_error": "content_id",
}


def touched_titles(validated: DataFrame, batch: DataFrame) -> DataFrame:
    """Titles whose primary, secondary or season documents appear in a batch of fetches."""
    valid = validated.select("content_id", "secondary_id")
    by_primary = batch.filter(F.col("source") == "primary").select(F.col("key").alias("content_id"))
    by_secondary = batch.filter(F.col("source") == "secondary").select(F.col("key").alias("secondary_id"))
    by_season = batch.filter(F.col("source") == "season").select(
        F.substring_index(F.col("key"), "/season/", 1).alias("secondary_id")
    )
    seconds = by_secondary.unionByName(by_season)
    return (
        valid.join(by_primary, "content_id", "left_semi").select("content_id")
        .unionByName(valid.join(seconds, "secondary_id", "left_semi").select("content_id"))
        .distinct()
    )


def upsert_dimensions(spark: SparkSession, raw_root: str, stored_root: str, since, out_root: str, run_ts) -> DataFrame:
    """Merge documents fetched after ``since`` into stored staging, dimensions and bridges.

    ``stored_root`` holds ``staging/`` and ``gold/`` built from documents fetched at
    or before ``since``. Only titles touched by the batch are re-enriched (their
    documents parsed again, against every fetch); their staging rows replace the
    stored ones. Per-title dimensions (titles, seasons, episodes) and bridges keep
    every untouched title's rows; shared dimensions (people, companies, networks,
    genres, interests) are recomputed only for keys that touched titles mention,
    from the merged staging. The result equals a full rebuild stamped with the same
    ``run_ts``. Writes a new version under ``out_root`` and returns its ``dim_content``.
    """
    inp = model.inputs_from_raw(spark, raw_root)
    inp.validated = inp.validated.checkpoint(eager=True)
    batch = inp.fetches.filter(F.col("fetched_at") > F.lit(since).cast("timestamp"))
    touched = touched_titles(inp.validated.filter("is_valid"), batch).checkpoint(eager=True)
    fresh = model.staging_from_inputs(model.stored_inputs(spark, inp, touched), run_ts)
    stored = model.read_staging(spark, f"{stored_root}/staging")

    def merged(name: str) -> DataFrame:
        old = getattr(stored, name)
        return old.join(touched, STAGING_KEYS[name], "left_anti").unionByName(getattr(fresh, name).select(*old.columns))

    _write_many({name: merged(name) for name in model.STAGING_NAMES}, f"{out_root}/staging")
    new_stg = model.read_staging(spark, f"{out_root}/staging")
    old_gold = model.load_model(spark, f"{stored_root}/gold").tables
    rebuilt = model.gold_tables(new_stg)

    def per_title(name: str) -> DataFrame:
        kept = old_gold[name].join(touched, "content_id", "left_anti")
        return kept.unionByName(rebuilt[name].join(touched, "content_id", "left_semi"))

    def shared(name: str, key: str, staging_name: str) -> DataFrame:
        old_keys = getattr(stored, staging_name).join(touched, "content_id", "left_semi").select(key)
        new_keys = getattr(new_stg, staging_name).join(touched, "content_id", "left_semi").select(key)
        affected = old_keys.unionByName(new_keys).distinct()
        kept = old_gold[name].join(affected, old_gold[name][key].eqNullSafe(affected[key]), "left_anti")
        return kept.unionByName(rebuilt[name].join(affected, rebuilt[name][key].eqNullSafe(affected[key]), "left_semi"))

    merged_gold = {
        "dim_content": per_title("dim_content"),
        "dim_season": per_title("dim_season"),
        "dim_episode": per_title("dim_episode"),
        "dim_person": shared("dim_person", "person_id", "content_person"),
        "dim_company": shared("dim_company", "company_id", "content_production"),
        "dim_network": shared("dim_network", "network_id", "content_network"),
        "dim_genre": shared("dim_genre", "genre_name", "content_genre"),
        "dim_interest": shared("dim_interest", "interest_name", "content_interest"),
    }
    _write_many(merged_gold, f"{out_root}/gold")
    dims = model.load_model(spark, f"{out_root}/gold").tables
    bridges = {
        "bridge_genre": star.bridge_genre(new_stg.content_genre, dims["dim_content"], dims["dim_genre"]),
        "bridge_person": star.bridge_person(new_stg.content_person, dims["dim_content"], dims["dim_person"]),
        "bridge_company": star.bridge_company(new_stg.content_production, dims["dim_content"], dims["dim_company"]),
        "bridge_interest": star.bridge_interest(new_stg.content_interest, dims["dim_content"], dims["dim_interest"]),
        "bridge_network": star.bridge_network(new_stg.content_network, dims["dim_content"], dims["dim_network"]),
    }
    _write_many({
        name: old_gold[name].join(touched, "content_id", "left_anti").unionByName(bridges[name].join(touched, "content_id", "left_semi"))
        for name in BRIDGES
    }, f"{out_root}/gold")
    return read_table(spark, table_path(f"{out_root}/gold", "dim_content"), schemas.GOLD["dim_content"])


def write_content_profile(spark: SparkSession, gold_root: str, fact_path: str, out_path: str) -> int:
    """Materialise the wide title profile from the stored model, so reports read one table.

    The profile joins a dozen per-title aggregates; writing it once after the gold
    build spares every report from recomputing them. Returns the rows written.
    """
    from chartlake.operators import profile

    m = model.load_model(spark, gold_root, fact_path)
    return _observed_write(profile.content_profile(m), "content_profile", lambda d, o: write_overwrite(d, out_path, o))
