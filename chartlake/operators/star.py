"""The star schema: dimensions unique on their keys and many-to-many bridges.

``dedupe`` keeps a deterministic survivor per key: the row with the fewest nulls,
then the smallest values of the remaining columns in order, nulls last. It is a
``min`` over an ordering struct, so Spark combines rows map-side before the shuffle
and a key shared by a large share of all rows (a busy company or person) never
lands whole in one task. Bridges keep distinct pairs whose keys exist in both
dimensions, through semi joins that cannot fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake import schemas
from chartlake.functions import episode_key, season_key


def dedupe(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key with a deterministic survivor; a null key keeps one row.

    ``columns`` lists the output columns in order (keys included); the non-key
    columns, in this order, break ties after the null count.
    """
    columns = columns or df.columns
    rest = [c for c in columns if c not in keys]
    nulls = sum((F.col(c).isNull().cast("int") for c in rest), F.lit(0))
    order = [nulls.alias("_nulls")]
    for i, c in enumerate(rest):
        order.append(F.col(c).isNull().alias(f"_n{i}"))
        order.append(F.col(c).alias(f"_v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_best"))
    return best.select(*[
        F.col(c) if c in keys else F.col(f"_best._v{rest.index(c)}").alias(c) for c in columns
    ])


def _names(ddl: str) -> list[str]:
    return schemas.column_names(ddl)


def dim_content(detail: DataFrame) -> DataFrame:
    """One row per ``content_id`` with the 19 staging columns."""
    return dedupe(detail, ["content_id"], _names(schemas.CONTENT_DETAIL))


def dim_person(credits: DataFrame) -> DataFrame:
    """One row per ``person_id`` across all roles."""
    cols = ["person_id", "person_name", "person_homepage", "person_poster"]
    return dedupe(credits.select(*cols), ["person_id"], cols)


def dim_genre(genres: DataFrame) -> DataFrame:
    """The distinct genre names, compared exactly."""
    return genres.select("genre_name").distinct()


def dim_interest(interests: DataFrame) -> DataFrame:
    """The distinct interest names; empty input gives an empty table."""
    return interests.select("interest_name").distinct()


def dim_company(companies: DataFrame) -> DataFrame:
    """One row per ``company_id``."""
    cols = ["company_id", "company_name", "company_poster"]
    return dedupe(companies.select(*cols), ["company_id"], cols)


def dim_network(networks: DataFrame) -> DataFrame:
    """One row per ``network_id``, or per ``network_name`` when the input has no id column."""
    if "network_id" not in networks.columns:
        return networks.select("network_name").distinct().select(
            F.lit(None).cast("bigint").alias("network_id"), "network_name", F.lit(None).cast("string").alias("network_poster")
        )
    cols = ["network_id", "network_name", "network_poster"]
    return dedupe(networks.select(*cols), ["network_id"], cols)


def dim_season(seasons: DataFrame) -> DataFrame:
    """One row per title and season number, with its ``season_key``."""
    cols = ["content_id", "season_number", "air_date", "episode_count", "name", "overview", "poster_path"]
    best = dedupe(seasons.select(*cols), ["content_id", "season_number"], cols)
    return best.select(season_key("content_id", "season_number").alias("season_key"), *cols)


def dim_episode(episodes: DataFrame) -> DataFrame:
    """One row per title, season and episode, with ``season_key`` and ``episode_key``."""
    cols = _names(schemas.CONTENT_EPISODE)
    best = dedupe(episodes.select(*cols), ["content_id", "season_number", "episode_number"], cols)
    return best.select(
        episode_key("content_id", "season_number", "episode_number").alias("episode_key"),
        season_key("content_id", "season_number").alias("season_key"),
        *cols,
    )


def bridge(staging: DataFrame, columns: list[str], *dims: tuple[DataFrame, str]) -> DataFrame:
    """Distinct ``columns`` rows of ``staging`` whose keys exist in each ``(dimension, key)``.

    Null keys never match a semi join, so they drop out.
    """
    rows = staging.select(*columns)
    for dim, key in dims:
        rows = rows.join(dim.select(key), key, "left_semi")
    return rows.distinct().select(*columns)


def bridge_genre(genres: DataFrame, content: DataFrame, genre: DataFrame) -> DataFrame:
    return bridge(genres, ["content_id", "genre_name"], (content, "content_id"), (genre, "genre_name"))


def bridge_interest(interests: DataFrame, content: DataFrame, interest: DataFrame) -> DataFrame:
    return bridge(interests, ["content_id", "interest_name"], (content, "content_id"), (interest, "interest_name"))


def bridge_company(companies: DataFrame, content: DataFrame, company: DataFrame) -> DataFrame:
    return bridge(companies, ["content_id", "company_id"], (content, "content_id"), (company, "company_id"))


def bridge_network(networks: DataFrame, content: DataFrame, network: DataFrame) -> DataFrame:
    """Keyed on ``network_id``, or on ``network_name`` when the input has no id column."""
    key = "network_id" if "network_id" in networks.columns else "network_name"
    return bridge(networks, ["content_id", key], (content, "content_id"), (network, key))


def bridge_person(credits: DataFrame, content: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct credit rows over all five columns, so one person may hold several roles."""
    cols = ["content_id", "person_id", "role_type", "character_names", "order_no"]
    return bridge(credits, cols, (content, "content_id"), (person, "person_id"))


# Reference SQL (DuckDB) for the dimensions and bridges, used by the tests. Each
# ``{name}`` placeholder is filled with the staging table's reference SQL.
def dedupe_sql(source: str, keys: list[str], columns: list[str]) -> str:
    rest = [c for c in columns if c not in keys]
    nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in rest) or "0"
    order = ", ".join([f"{nulls} ASC"] + [f"{c} ASC NULLS LAST" for c in rest])
    part = ", ".join(keys)
    cols = ", ".join(columns)
    return f"""
SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS _rn FROM ({source}) s
) WHERE _rn = 1
"""


def _sql_key(*parts: str) -> str:
    pieces = []
    for i, p in enumerate(parts):
        if i == 0:
            pieces.append(p)
        else:
            tag = "_S" if i == 1 else "_E"
            pieces.append(f"'{tag}' || CASE WHEN length(CAST({p} AS VARCHAR)) < 2 THEN lpad(CAST({p} AS VARCHAR), 2, '0') ELSE CAST({p} AS VARCHAR) END")
    return " || ".join(pieces)


def gold_sql(stg: dict[str, str]) -> dict[str, str]:
    """Reference SQL of every dimension and bridge, from the staging reference SQL."""
    content_cols = _names(schemas.CONTENT_DETAIL)
    episode_cols = _names(schemas.CONTENT_EPISODE)
    season_cols = ["content_id", "season_number", "air_date", "episode_count", "name", "overview", "poster_path"]
    dim = {
        "dim_content": dedupe_sql(stg["content_detail"], ["content_id"], content_cols),
        "dim_person": dedupe_sql(stg["union_credits"], ["person_id"], ["person_id", "person_name", "person_homepage", "person_poster"]),
        "dim_genre": f"SELECT DISTINCT genre_name FROM ({stg['extract_genres']}) g",
        "dim_interest": f"SELECT DISTINCT interest_name FROM ({stg['extract_interests']}) i",
        "dim_company": dedupe_sql(stg["extract_companies"], ["company_id"], ["company_id", "company_name", "company_poster"]),
        "dim_network": dedupe_sql(stg["extract_networks"], ["network_id"], ["network_id", "network_name", "network_poster"]),
    }
    seasons = dedupe_sql(stg["extract_seasons"], ["content_id", "season_number"], season_cols)
    dim["dim_season"] = f"SELECT {_sql_key('content_id', 'season_number')} AS season_key, * FROM ({seasons}) s"
    episodes = dedupe_sql(stg["match_episodes"], ["content_id", "season_number", "episode_number"], episode_cols)
    dim["dim_episode"] = (
        f"SELECT {_sql_key('content_id', 'season_number', 'episode_number')} AS episode_key, "
        f"{_sql_key('content_id', 'season_number')} AS season_key, * FROM ({episodes}) e"
    )

    def bridge_sql(source: str, cols: list[str], *dims: tuple[str, str]) -> str:
        conds = " AND ".join(f"{k} IN (SELECT {k} FROM ({dim[d]}) x WHERE {k} IS NOT NULL)" for d, k in dims)
        return f"SELECT DISTINCT {', '.join(cols)} FROM ({source}) s WHERE {conds}"

    content = ("dim_content", "content_id")
    dim["bridge_genre"] = bridge_sql(stg["extract_genres"], ["content_id", "genre_name"], content, ("dim_genre", "genre_name"))
    dim["bridge_interest"] = bridge_sql(stg["extract_interests"], ["content_id", "interest_name"], content, ("dim_interest", "interest_name"))
    dim["bridge_company"] = bridge_sql(stg["extract_companies"], ["content_id", "company_id"], content, ("dim_company", "company_id"))
    dim["bridge_network"] = bridge_sql(stg["extract_networks"], ["content_id", "network_id"], content, ("dim_network", "network_id"))
    dim["bridge_person"] = bridge_sql(
        stg["union_credits"], ["content_id", "person_id", "role_type", "character_names", "order_no"], content, ("dim_person", "person_id")
    )
    return dim
