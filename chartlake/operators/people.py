"""Matching people of the secondary source with those of the primary source.

The two sources number people differently. A creator (secondary source) who also directs or acts
(primary source) is found through the titles that credit both under one name.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The task-side function is shipped by value, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Names in upper case, with accents composed and without white space at the ends; Spark has no function that composes."""
    def one(name: str | None) -> str | None:
        return None if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).upper()).strip()

    return names.map(one)


def match_people(credits: DataFrame) -> DataFrame:
    """``secondary_person_id, person_id, shared_titles`` for every person with a ``creator`` credit.

    The match is the person of the other credits who shares most titles under an equal name, ties going to
    the least id; null, with 0 titles, when no title credits both. Credits without an id or a name take no part.
    """
    named = credits.filter("person_id <> '' AND person_name <> ''").select("content_id", "person_id", "person_name", (F.col("role_type") == "creator").alias("creator"))
    once = named.withColumn("creator", F.coalesce("creator", F.lit(False))).distinct().withColumn("name", comparable_name("person_name"))
    creators = once.filter("creator").select("content_id", "name", F.col("person_id").alias("secondary_person_id")).distinct()
    others = once.filter("NOT creator").select("content_id", "name", "person_id").distinct()
    shared = creators.join(others, ["content_id", "name"]).groupBy("secondary_person_id", "person_id").agg(F.count_distinct("content_id").alias("n"))
    best = shared.groupBy("secondary_person_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "person_id")).alias("best"))
    return creators.select("secondary_person_id").distinct().join(best, "secondary_person_id", "left").select(
        "secondary_person_id", "best.person_id", F.coalesce(-F.col("best.n"), F.lit(0)).cast("bigint").alias("shared_titles")
    )
