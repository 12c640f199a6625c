"""Landing raw JSON: arrays of records from files or inline text, flattened one level.

These replace a single-machine converter: Spark reads the files in parallel with a
declared schema, so an all-null field never changes the table's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.sources.tables import WriteCount, write_overwrite


def ingest_json(spark: SparkSession, source, schema) -> DataFrame:
    """Records from JSON files (a path or list of paths) or inline JSON texts.

    ``source`` as a list of strings starting with ``[`` or ``{`` is read as inline
    documents; anything else is a path. Each file or text holds an array of records
    (or one record). Empty input is an error: a landing run with nothing to land
    must not silently replace yesterday's table.
    """
    ddl = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1]
    inline = isinstance(source, (list, tuple)) and all(isinstance(s, str) and s.lstrip()[:1] in "[{" for s in source)
    if inline:
        texts = spark.createDataFrame([(s,) for s in source], "body string")
    else:
        # Each landed file is one JSON document (a list page), read whole so that
        # lists nested inside the top-level list are flattened like inline text.
        texts = spark.read.text(source, wholetext=True).withColumnRenamed("value", "body")
    records = flatten_records(texts, "body", ddl)
    if records.isEmpty():
        raise ValueError("no records to ingest")
    return records


def flatten_records(df: DataFrame, col: str, schema: str) -> DataFrame:
    """One row per record of a JSON text that mixes records and lists of records.

    The text is split into top-level elements; an element that is a list contributes
    its records (one level only). Rows keep the other columns of ``df``.
    """
    elements = F.from_json(F.col(col), "array<string>")
    records = F.flatten(F.transform(
        F.coalesce(elements, F.array(F.col(col))),
        lambda e: F.when(F.ltrim(e).startswith("["), F.from_json(e, "array<string>")).otherwise(F.array(e)),
    ))
    others = [c for c in df.columns if c != col]
    exploded = df.select(*others, F.explode(records).alias("_rec"))
    parsed = F.from_json(F.col("_rec"), schema)
    return exploded.select(*others, parsed.alias("_r")).select(*others, "_r.*")


def json_file_records(spark: SparkSession, source, schema: str) -> DataFrame:
    """The records of JSON files that each hold one list, or one record; reading fails on a file that is no valid JSON.

    Each file is parsed as the only element of an array and as the only field of an object: text after
    its end passes one of them at most.
    """
    files = spark.read.text(source, wholetext=True).select("value", F.input_file_name().alias("file"))
    alone = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), "value", F.lit("}")), "v string")["v"].isNotNull()
    wrong = F.raise_error(F.concat(F.lit("not valid JSON: "), "file")).cast("string")
    return flatten_records(files.select(F.when(alone & field, F.col("value")).otherwise(wrong).alias("value")), "value", schema)


def write_raw(df: DataFrame, path: str) -> WriteCount:
    """Replace a raw table with Snappy Parquet; reports the location and record count."""
    from pyspark.sql import Observation

    obs = Observation("raw")
    write_overwrite(df, path, obs)
    return WriteCount(path, int(obs.get.get("rows", 0)))
