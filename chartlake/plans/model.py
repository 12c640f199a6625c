"""Staging, gold tables and the semantic model, composed lazily from raw tables.

``Staging`` is what the enrichment job writes, ``gold_tables`` what the gold build
writes, and ``Model`` is the fourteen gold tables (eight dimensions, five bridges
and the fact) that measures read. Every piece is a lazy DataFrame, so a query that
needs only the fact never touches the documents, and Catalyst prunes what each
query does not read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions.columns import DEFAULT_IMAGE_BASE
from chartlake.operators import chart, documents, popularity, ranking, star
from chartlake.session import scratch_path
from chartlake.sources.payloads import SOURCES, current_of_source, documents_in_place, tag_payloads
from chartlake.sources.tables import path_exists, path_state, read_optional, read_raw, read_table, table_path, write_overwrite

STAGING_NAMES = list(schemas.STAGING)
GOLD_NAMES = list(schemas.GOLD)
OPTIONAL_STAGING = ("content_interest", "content_network", "content_season", "content_episode")


@dataclass
class Inputs:
    """The raw-table stages every document query starts from."""

    entries: DataFrame
    ids: DataFrame
    validated: DataFrame
    fetches: DataFrame
    current: dict[str, DataFrame]
    titles: DataFrame
    docs: DataFrame
    #: ``content_id, p`` of all parsed primary documents, where they are stored by themselves.
    primary: DataFrame | None = None


def chart_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Chart entries and the id lookup table."""
    entries = chart.chart_entries(read_raw(spark, root, "chart_pulls"))
    return entries, read_raw(spark, root, "id_links")


def fetches_of(spark: SparkSession, root: str, source: str, fetched_until=None) -> DataFrame:
    """One of the three fetch tables tagged with its source, optionally as known at a time."""
    table, key = SOURCES[source]
    fetches = tag_payloads(read_raw(spark, root, table), source, key)
    if fetched_until is not None:
        fetches = fetches.filter(F.col("fetched_at") <= F.lit(fetched_until).cast("timestamp"))
    return fetches


def all_fetches(spark: SparkSession, root: str, fetched_until=None) -> DataFrame:
    """The three fetch tables as one, optionally as known at a time."""
    return reduce(DataFrame.unionByName, [fetches_of(spark, root, source, fetched_until) for source in SOURCES])


def inputs_from_raw(spark: SparkSession, root: str, fetched_until=None) -> Inputs:
    """Chart entries, content ids, validation, current documents and parsed documents.

    ``fetched_until`` builds the inputs as they were known at that time.
    """
    entries, links = chart_inputs(spark, root)
    ids = chart.content_ids(entries, links)
    validated = chart.validate_ids(ids)
    current = {source: current_of_source(fetches_of(spark, root, source, fetched_until), source) for source in SOURCES}
    titles = documents.title_documents(validated, current["primary"], current["secondary"])
    return Inputs(entries, ids, validated, all_fetches(spark, root, fetched_until), current, titles, documents.enriched_docs(titles))


def stored_inputs(spark: SparkSession, inp: Inputs, only: DataFrame | None = None) -> Inputs:
    """The inputs with every document parsed and written once, so that each staging table reads only its fields.

    ``only`` restricts them to some titles, whose documents alone are parsed.
    """
    path = scratch_path(spark, "title-documents")
    if only is None:
        validated = inp.validated.checkpoint(eager=True)
        stored = []
        for source, schema in (("primary", schemas.PRIMARY_DOC), ("secondary", schemas.SECONDARY_DOC)):
            fetches = inp.fetches.filter(F.col("source") == source)
            parsed = documents.parsed_documents(documents_in_place(fetches), schema)
            write_overwrite(parsed, f"{path}/{source}")
            stored.append(read_table(spark, f"{path}/{source}", parsed.schema))
        titles = documents.titles_with(validated, *stored)
        primary = stored[0].select(F.col("key").alias("content_id"), F.col("doc").alias("p"))
    else:
        primary = None
        validated = inp.validated.join(only, "content_id", "left_semi")
        titles = documents.title_documents(validated, inp.current["primary"], inp.current["secondary"])
        write_overwrite(titles, path)
        titles = read_table(spark, path, titles.schema)
    return Inputs(inp.entries, inp.ids, validated, inp.fetches, inp.current, titles, documents.enriched_docs(titles), primary)


def default_run_ts(fetches: DataFrame):
    """The run time stamped on title rows when none is given: the latest successful document fetch.

    Deriving it from the data keeps reruns over the same inputs identical.
    """
    return fetches.filter("http_status = 200").agg(F.max("fetched_at")).scalar()


class Tables(Mapping):
    """A name -> DataFrame mapping whose frames are built on first access.

    Building a DataFrame in PySpark analyses its plan at once, so a model of fifteen
    deep plans is only built as far as a query actually reads it.
    """

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        self._factories = dict(factories)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._factories[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)

    def factories(self) -> dict[str, Callable[[], DataFrame]]:
        """What builds each table."""
        return dict(self._factories)

    def built(self) -> list[str]:
        """Names of the tables built so far."""
        return list(self._built)

    def __setitem__(self, name: str, value) -> None:
        self._factories[name] = value if callable(value) else (lambda v=value: v)
        self._built.pop(name, None)


class Staging:
    """The nine staging tables of the enrichment job, by attribute or ``tables()``."""

    def __init__(self, tables: Mapping):
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self._tables[name]
        except KeyError:
            raise AttributeError(name) from None

    def tables(self) -> dict[str, DataFrame]:
        return {n: self._tables[n] for n in STAGING_NAMES}


def staging_from_inputs(inp: Inputs, run_ts=None, image_base: str = DEFAULT_IMAGE_BASE) -> Staging:
    docs = inp.docs

    def seasons() -> DataFrame:
        return documents.extract_seasons(docs, image_base)

    t = Tables({})
    t["content_detail"] = lambda: documents.content_detail(docs, default_run_ts(inp.fetches) if run_ts is None else run_ts)
    t["content_person"] = lambda: documents.union_credits(
        documents.extract_directors(docs), documents.extract_cast(docs), documents.extract_creators(docs)
    )
    t["content_production"] = lambda: documents.extract_companies(docs, image_base)
    t["content_network"] = lambda: documents.extract_networks(docs, image_base)
    t["content_genre"] = lambda: documents.extract_genres(docs)
    t["content_interest"] = lambda: documents.extract_interests(docs)
    t["content_season"] = lambda: seasons().drop("secondary_id")
    t["content_episode"] = lambda: documents.match_episodes(
        documents.extract_episodes(seasons(), inp.current["season"], image_base), docs if inp.primary is None else inp.primary
    )
    t["content_error"] = lambda: documents.enrichment_errors(inp.validated, inp.titles)
    return Staging(t)


def staging_from_raw(spark: SparkSession, root: str, run_ts=None, image_base: str = DEFAULT_IMAGE_BASE) -> Staging:
    return staging_from_inputs(inputs_from_raw(spark, root), run_ts, image_base)


def read_staging(spark: SparkSession, root: str) -> Staging:
    """Read written staging tables; the optional ones may be absent."""
    t = Tables({})
    for name, ddl in schemas.STAGING.items():
        path = table_path(root, name)
        if name in OPTIONAL_STAGING:
            t[name] = lambda p=path, d=ddl: read_optional(spark, p, d)
        else:
            t[name] = lambda p=path, d=ddl: read_table(spark, p, d)
    t["content_network"] = lambda: _stored_networks(spark, table_path(root, "content_network"))
    return Staging(t)


def _stored_networks(spark: SparkSession, path: str) -> DataFrame:
    """The networks of titles, without an id column where the stored table has none."""
    networks = read_optional(spark, path, schemas.STAGING["content_network"])
    if path_exists(spark, path) and "network_id" not in spark.read.parquet(path).columns:
        return networks.drop("network_id")
    return networks


def gold_tables(stg: Staging) -> Tables:
    """The eight dimensions and five bridges built from staging, built on first access."""
    g = Tables({})
    g["dim_content"] = lambda: star.dim_content(stg.content_detail)
    g["dim_person"] = lambda: star.dim_person(stg.content_person)
    g["dim_genre"] = lambda: star.dim_genre(stg.content_genre)
    g["dim_episode"] = lambda: star.dim_episode(stg.content_episode)
    g["dim_season"] = lambda: star.dim_season(stg.content_season)
    g["dim_company"] = lambda: star.dim_company(stg.content_production)
    g["dim_interest"] = lambda: star.dim_interest(stg.content_interest)
    g["dim_network"] = lambda: star.dim_network(stg.content_network)
    g["bridge_genre"] = lambda: star.bridge_genre(stg.content_genre, g["dim_content"], g["dim_genre"])
    g["bridge_person"] = lambda: star.bridge_person(stg.content_person, g["dim_content"], g["dim_person"])
    g["bridge_company"] = lambda: star.bridge_company(stg.content_production, g["dim_content"], g["dim_company"])
    g["bridge_interest"] = lambda: star.bridge_interest(stg.content_interest, g["dim_content"], g["dim_interest"])
    g["bridge_network"] = lambda: star.bridge_network(stg.content_network, g["dim_content"], g["dim_network"])
    return g


def fact_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """The whole popularity fact (``rank_history``) from the popularity pulls."""
    landed = popularity.land_popularity(read_raw(spark, root, "popularity_pulls"))
    return ranking.rank_history(ranking.daily_rank(popularity.daily_snapshot(landed)))


class Model:
    """The fourteen gold tables that measures read, by name."""

    def __init__(self, tables: Mapping, staging: "Staging | None" = None, parent: "Model | None" = None,
                 predicates: dict | None = None, latest_day: Callable | None = None):
        self.tables = tables
        self.staging = staging
        self.parent = parent
        self.predicates = predicates or {}
        self._latest: list = []
        self._latest_day = latest_day or (lambda: self.fact.agg(F.max("load_date")).first()[0])

    @property
    def root(self) -> "Model":
        """The unsliced model (itself when not sliced)."""
        return self.parent.root if self.parent is not None else self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("tables", "staging", "parent", "predicates"):
            raise AttributeError(name)
        try:
            return self.tables[name]
        except KeyError:
            raise AttributeError(name) from None

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_popularity"]

    def latest(self) -> F.Column:
        """The greatest load date of the whole (unsliced) fact.

        It is read once per model, so that every use is a literal that reaches the stored fact's partitions.
        """
        root = self.root
        if not root._latest:
            root._latest.append(root._latest_day())
        return F.lit(root._latest[0]).cast("date")

    def register(self, prefix: str = "") -> None:
        """Expose every table as a temporary view for SQL."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(prefix + name)


def model_from_raw(spark: SparkSession, root: str, run_ts=None, image_base: str = DEFAULT_IMAGE_BASE) -> Model:
    """The model composed lazily from raw tables (no table is written)."""
    inputs: list = []

    def staging() -> Staging:
        if not inputs:
            inputs.append(staging_from_raw(spark, root, run_ts, image_base))
        return inputs[0]

    lazy_staging = Staging(Tables({n: (lambda n=n: getattr(staging(), n)) for n in STAGING_NAMES}))
    gold = gold_tables(lazy_staging)
    gold["fact_popularity"] = lambda: fact_from_raw(spark, root)
    return Model(gold)


def load_model(spark: SparkSession, gold_root: str, fact_path: str | None = None) -> Model:
    """The model read from written gold tables; the fact is discovered by ``load_date`` partitions."""
    tables = Tables({
        name: (lambda p=table_path(gold_root, name), d=ddl: read_table(spark, p, d)) for name, ddl in schemas.GOLD.items()
    })
    fact_path = fact_path or table_path(gold_root, "fact_popularity")
    tables["fact_popularity"] = lambda: read_optional(spark, fact_path, schemas.FACT).select(*schemas.FACT_COLUMNS)
    return Model(tables)



_BUILT: dict[tuple, tuple] = {}


def _raw_state(spark: SparkSession, root: str) -> tuple:
    """Size and latest change of each raw table's files; differs as soon as new data lands."""
    names = ("popularity_pulls", "title_docs", "detail_docs", "season_docs", "chart_pulls", "id_links")
    return tuple(path_state(spark, table_path(root, name)) for name in names)


def built_model(spark: SparkSession, root: str, run_ts=None) -> "Model":
    """The model as the daily jobs store it: every table written once, then read.

    A staging, gold or fact table is written under a fresh folder of the session's
    checkpoint folder when it is first read, with those that it is made from; so a
    report costs the tables that it shows. Later queries in the same session read the
    stored tables, until new raw data lands. The fact is stored by load date.
    """
    from chartlake.plans import jobs

    key = (spark.sparkContext.applicationId, root, run_ts)
    state = _raw_state(spark, root)
    if _BUILT.get(key, (None,))[0] != state:
        out = scratch_path(spark, "model")
        inputs: list = []

        def landed() -> DataFrame:
            return popularity.land_popularity(read_raw(spark, root, "popularity_pulls"))

        def staging() -> Staging:
            if not inputs:
                inputs.append(staging_from_inputs(stored_inputs(spark, inputs_from_raw(spark, root)), run_ts))
            return inputs[0]

        def stored(path: str, ddl: str, factory: Callable[[], DataFrame]) -> DataFrame:
            write_overwrite(factory(), path)
            return read_table(spark, path, ddl)

        def stored_fact() -> DataFrame:
            ranked = ranking.daily_rank(popularity.daily_snapshot(landed())).checkpoint(eager=True)
            jobs.write_fact_history(spark, ranking.rank_history(ranked), f"{out}/fact_popularity")
            return load_model(spark, out, f"{out}/fact_popularity").fact

        stg = Staging(Tables({
            n: (lambda n=n, d=d: stored(table_path(f"{out}/staging", n), d, lambda: getattr(staging(), n))) for n, d in schemas.STAGING.items()
        }))
        gold = gold_tables(stg)
        # Matched episodes are dealt out by the key of their dimension already, so they go there without being stored first.
        gold["dim_episode"] = lambda: star.dim_episode(staging().content_episode)
        for name, make in gold.factories().items():
            gold[name] = lambda n=name, f=make: stored(table_path(f"{out}/gold", n), schemas.GOLD[n], f)
        gold["fact_popularity"] = stored_fact
        # Every day with readings is in the fact, so its latest day needs no fact.
        _BUILT[key] = state, Model(gold, stg, latest_day=lambda: landed().agg(F.max("load_date")).first()[0])
    return _BUILT[key][1]


# Bridge, its dimension and the dimension column each slicing predicate filters on.
SLICE_BRIDGES = {
    "genres": ("bridge_genre", "dim_genre", "genre_name"),
    "interests": ("bridge_interest", "dim_interest", "interest_name"),
    "networks": ("bridge_network", "dim_network", "network_name"),
    "companies": ("bridge_company", "dim_company", "company_name"),
    "persons": ("bridge_person", "dim_person", "person_name"),
}
SLICE_KEYS = {"genres": "genre_name", "interests": "interest_name", "networks": "network_id",
              "companies": "company_id", "persons": "person_id"}


def slice_model(m: Model, genres=None, interests=None, networks=None, companies=None, persons=None,
                titles=None, types=None, dates=None) -> Model:
    """The model restricted the way a report filter restricts it.

    Each predicate is a list of values (names for genres, interests, networks,
    companies and persons; ids for titles; content types; load dates, or a
    ``(first, last)`` pair of dates). Predicates on different tables intersect: the
    chosen titles are those meeting all of them, found with semi joins, so no title
    is counted twice. The fact, seasons, episodes and bridges keep only the chosen
    titles, a filtered bridge and its dimension only the listed values; the people and companies left are those linked to them. ``latest`` and
    other measures that ignore filters read the unsliced ``root``.
    """
    spark = m.dim_content.sparkSession
    chosen = m.dim_content.select("content_id")
    listed: dict[str, tuple[str, DataFrame]] = {}
    preds = dict(genres=genres, interests=interests, networks=networks, companies=companies, persons=persons)
    for name, values in preds.items():
        if values is None:
            continue
        bridge, dim, col = SLICE_BRIDGES[name]
        key = SLICE_KEYS[name]
        picked = m.tables[dim].filter(F.col(col).isin(list(values)))
        listed[bridge] = listed[dim] = key, picked
        linked = m.tables[bridge].join(picked.select(key), key, "left_semi").select("content_id")
        chosen = chosen.join(linked, "content_id", "left_semi")
    if titles is not None:
        chosen = chosen.filter(F.col("content_id").isin(list(titles)))
    if types is not None:
        chosen = chosen.join(m.dim_content.filter(F.col("content_type").isin(list(types))), "content_id", "left_semi")
    fact = m.fact
    if dates is not None:
        if isinstance(dates, tuple) and len(dates) == 2:
            fact = fact.filter(F.col("load_date").between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
        else:
            fact = fact.filter(F.col("load_date").isin(list(dates)))
        chosen = chosen.join(fact.select("content_id"), "content_id", "left_semi")

    def keep(df: DataFrame) -> DataFrame:
        return df.join(chosen, "content_id", "left_semi")

    def only_listed(name: str) -> DataFrame:
        """A bridge or dimension with the values that its filter lists; all of it without one."""
        if name not in listed:
            return m.tables[name]
        key, picked = listed[name]
        return m.tables[name].join(picked.select(key), key, "left_semi")

    t = Tables({})
    t["dim_content"] = lambda: keep(m.dim_content)
    t["fact_popularity"] = lambda: keep(fact)
    t["dim_season"] = lambda: keep(m.dim_season)
    t["dim_episode"] = lambda: m.dim_episode.join(t["dim_season"].select("season_key"), "season_key", "left_semi")
    for bridge in ("bridge_genre", "bridge_interest", "bridge_network", "bridge_company", "bridge_person"):
        t[bridge] = lambda b=bridge: keep(only_listed(b))
    for dim in ("dim_genre", "dim_interest", "dim_network"):
        t[dim] = lambda d=dim: only_listed(d)
    t["dim_company"] = lambda: m.dim_company.join(t["bridge_company"].select("company_id"), "company_id", "left_semi")
    t["dim_person"] = lambda: m.dim_person.join(t["bridge_person"].select("person_id"), "person_id", "left_semi")
    predicates = {k: v for k, v in dict(preds, titles=titles, types=types, dates=dates).items() if v is not None}
    return Model(t, parent=m, predicates=predicates)
