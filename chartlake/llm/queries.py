"""The operators applied to whole tables of documents, vectors, pages and conversations.

Every function takes the session and a folder of Parquet tables and returns one row per item with
its result, long texts and lists as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import chat, importance, language, mixing, near_vectors, neighbours, ngram_join, packing, quality, toxicity, warc
from chartlake.llm.bpe import Tokenizer
from chartlake.llm.samples import in_fold, labelled_texts
from chartlake.session import checkpoint_dir, scratch_path

#: Labelled documents of each class that a classifier is fitted on, at most about.
SAMPLE_PER_CLASS = 1500

#: Documents of each language that its pieces are learnt from, at most about.
SAMPLE_PER_LANGUAGE = 300

#: Scores from which a document counts as toxic, and as good.
TOXIC, GOOD = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fitted on the labelled documents outside the held-out quarter."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.fit_toxicity(labelled_texts(docs, labels, "toxic", ~in_fold("doc_id", 4, 2), SAMPLE_PER_CLASS))


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Fitted on the labelled documents outside the held-out third."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.fit_quality(labelled_texts(docs, labels, "quality", ~in_fold("doc_id", 3, 1), SAMPLE_PER_CLASS))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the offending spans."""
    scored = toxicity.toxicity(spark, toxicity_model(spark, folder), F.col("text").cast("string"))
    return _table(spark, folder, "documents").select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), scored.alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC).cast("int").alias("predicted"), "t.spans"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    tokenizer = Tokenizer(spark)
    ids = _table(spark, folder, "documents").select("doc_id", tokenizer.encode(F.col("text").cast("string")).alias("ids"))
    return ids.withColumn("decoded", tokenizer.decode(F.col("ids"))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out quarter."""
    docs = _table(spark, folder, "documents")
    sample = language.sample_languages(docs, ~in_fold("doc_id", 4, 2), SAMPLE_PER_LANGUAGE)
    model = language.fit_language(sample, language.letter_pieces())
    found = language.language(spark, model, F.col("text").cast("string"))
    return docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), found.alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, group and representative of every vector at a cosine of at least 0.95."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages as WARC bundles and returns what the archives then hold of each."""
    checkpoint_dir(spark)
    index = warc.write_bundles(warc.mark_revisits(_table(spark, folder, "pages")), scratch_path(spark, "warc"))
    return warc.read_records(index).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return neighbours.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with the weight of each passage in it."""
    scored = quality.quality(spark, quality_model(spark, folder), F.col("text").cast("string"))
    return _table(spark, folder, "documents").select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), scored.alias("q")).select(
        "doc_id", "held_out", "q.score", (F.col("q.score") >= GOOD).cast("int").alias("predicted"), "q.attention"
    )


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads the texts back and digests turns and learnt text."""
    back = chat.format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        chat.read_conversation(F.col("formatted"), F.col("learnt")).alias("back"),
    )
    said = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("back.learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("back.learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document belongs into a mixture of nearly even sources."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", F.col("mix.tokens").alias("n_tokens"), "mix.weight", "mix.copies", "mix.block")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles of every document and its group of near-duplicates."""
    return ngram_join.join_documents(_table(spark, folder, "documents"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's; every document's weight and rank."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)
