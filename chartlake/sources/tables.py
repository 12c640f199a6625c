"""Reading and writing Parquet tables with declared schemas.

Readers never infer a schema. ``read_optional`` treats only a missing path as an
empty table; every other failure (corrupt file, permission, schema clash) is raised.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake import schemas
from chartlake.session import checkpoint_dir


@dataclass
class WriteCount:
    """Where a table was written and how many rows."""

    location: str
    rows: int


def _schema(schema) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T._parse_datatype_string(schema)


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``{root}/{name}.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a required Parquet table with a declared schema."""
    return spark.read.schema(_schema(schema)).parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the six raw input tables under ``root``."""
    return read_table(spark, table_path(root, name), schemas.RAW_TABLES[name])


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], _schema(schema))


def is_missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan a table that may be absent; only a missing path gives an empty table."""
    try:
        df = spark.read.schema(_schema(schema)).parquet(path)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as err:
        if is_missing_path(err):
            return empty_frame(spark, schema)
        raise


def path_state(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Bytes below a path and its latest change; None when it is missing."""
    if not path_exists(spark, path):
        return None
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(target).getLength(), files.getFileStatus(target).getModificationTime()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def write_overwrite(df: DataFrame, path: str, observation=None) -> None:
    """Replace a whole table with Snappy Parquet, also when ``df`` is empty.

    With an ``Observation``, its row count is filled in by the write itself.
    """
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str, observation=None) -> None:
    """Replace only the partitions present in ``df``; other partitions are untouched.

    Rows are brought together by partition value, so each task writes few files; Spark
    splits values with many rows over as many tasks as their size asks for. An empty
    ``df`` replaces nothing.
    """
    df = df.hint("rebalance", partition_col)
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(partition_col)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, day_col: str, covered: list) -> int:
    """Replace the partitions of all ``covered`` days by the rows of ``df``; returns the rows written.

    A covered day without rows becomes empty, however many it had before. The rows are
    stored once first, since the days that they hold must be known as well.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.checkpoint()
    held = {r[0]: r[1] for r in rows.groupBy(day_col).count().collect()}  # one row a day
    write_partitions(rows, path, day_col)
    nothing = rows.drop(day_col).limit(0)
    for day in sorted(set(covered) - set(held)):
        partition = f"{path}/{day_col}={day}"
        if path_exists(df.sparkSession, partition):
            write_overwrite(nothing, partition)
    return sum(held.values())
