"""Reports on the inputs: fields that documents carry, and how far each day's titles got."""

from __future__ import annotations

import json
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.sources.payloads import payload_status

# The task-side functions are shipped by value, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELDS = "array<struct<path: string, json_type: string, n: bigint>>"
_JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def fields_of(body: str) -> list[tuple[str, str, int]]:
    """Every field of one JSON document as ``(path, json_type, count)``, at any depth.

    Names are joined by dots and ``[]`` stands for the elements of an array.
    """
    counts: Counter = Counter()
    open_values = [("", json.loads(body))]
    while open_values:
        path, value = open_values.pop()
        if path:
            counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            open_values.extend((f"{path}.{name}" if path else name, inner) for name, inner in value.items())
        elif isinstance(value, list):
            open_values.extend((f"{path}[]", inner) for inner in value)
    return [(path, kind, n) for (path, kind), n in counts.items()]


def document_fields(fetches: DataFrame) -> DataFrame:
    """Catalogue of the fields in all readable documents: ``source, path, json_type`` with counts and dates.

    No schema lists these fields beforehand, so each document is walked once where it is
    read; only its field counts are shuffled, summed up per task.
    """
    @F.pandas_udf(_FIELDS)
    def fields(bodies: pd.Series) -> pd.Series:
        return bodies.map(fields_of)

    # A body is marked null rather than filtered out, as a filter may run after the walk.
    readable = F.when((F.col("http_status") == 200) & (payload_status("body") != "malformed"), F.col("body"))
    found = fetches.select("source", "fetched_at", F.explode(fields(F.coalesce(readable, F.lit("{}")))).alias("f"))
    return found.groupBy("source", "f.path", "f.json_type").agg(
        F.sum("f.n").alias("value_count"), F.count(F.lit(1)).alias("document_count"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    )


def run_coverage(listed: DataFrame, titles: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per chart day, how many listed titles were linked, enriched and read, and which readings were unlisted.

    ``listed`` holds the day's titles (``chart_date, id, secondary_id``), ``titles`` the
    title dimension and ``snapshot`` one popularity reading per title and day.
    """
    enriched = titles.select(F.col("content_id").alias("id"), F.lit(True).alias("_enriched"))
    days = listed.select("chart_date", "id", F.col("secondary_id").isNotNull().alias("_linked"), F.lit(True).alias("_listed"))
    read = snapshot.select(F.col("load_date").alias("chart_date"), "id", F.lit(True).alias("_read"))
    rows = days.join(enriched, "id", "left").join(read, ["chart_date", "id"], "full")
    return rows.groupBy("chart_date").agg(
        F.count_if(F.col("_listed")).alias("listed"),
        F.count_if(F.col("_linked")).alias("linked"),
        F.count_if(F.col("_enriched")).alias("enriched"),
        F.count_if(F.col("_listed") & F.col("_read")).alias("with_reading"),
        F.count_if(F.col("_read") & F.col("_listed").isNull()).alias("unlisted"),
    )
