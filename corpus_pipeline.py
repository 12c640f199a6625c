"""Prepares a corpus of documents for training: filter, remove near-duplicates, mix, encode.

Every stage takes the session, the documents that its predecessor kept and the folder with the
labels, and returns documents. `run` writes what a stage returns and reads it again for the next,
so a lost executor never costs more than one stage.

Stages work beside the documents' own columns, whatever those are named. Null texts count as empty
ones, texts of any length as whole, and repeated rows separately until near-duplicates are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import mixing, ngram_join, quality, toxicity
from chartlake.llm.bpe import Tokenizer, encode_documents
from chartlake.llm.queries import GOOD, TOXIC, quality_model, toxicity_model
from chartlake.session import scratch_path


def _whole(docs: DataFrame) -> Column:
    """All columns of a document in one, out of the way of those that a stage adds."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    score = quality.quality(spark, quality_model(spark, sf_dir), F.col("text").cast("string"))["score"]
    return docs.select(_whole(docs), score.alias("score")).where(F.col("score") >= GOOD).select("doc.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic spans that would give them a toxic score."""
    score = toxicity.toxicity(spark, toxicity_model(spark, sf_dir), F.col("text").cast("string"))["score"]
    return docs.select(_whole(docs), score.alias("score")).where(F.col("score") < TOXIC).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; those without an id come last.

    Ids can repeat or be missing, so id and text together name a row here. Of rows equal in both one
    stays, unless their text is too short to be compared.
    """
    text = F.col("text").cast("string")
    keyed = docs.select("doc_id", "text", _whole(docs), F.when(text.isNotNull(), F.xxhash64("doc_id", text)).alias("_key"))
    rows = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("rows"))
    groups = ngram_join.join_documents(keyed, "_key").withColumnRenamed("doc_id", "_key").join(rows, "_key").checkpoint()
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "_key")).alias("f")).select("f._key")
    others = groups.join(first, "_key", "left_anti").select("_key")
    repeated = groups.where("rows > 1 and n_shingles > 0").join(first, "_key", "left_semi").select("_key")
    once = keyed.join(others.union(repeated), "_key", "left_anti")
    return once.union(keyed.join(repeated, "_key", "left_semi").select(once.columns).dropDuplicates(["_key"])).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the weight of its source asks for."""
    return mixing.repeat_documents(mixing.mix_sources(docs.select("doc_id", "source", "text", _whole(docs)))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids in place of the text."""
    return encode_documents(docs, Tokenizer(spark)).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result is stored in the session's shared folder."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
