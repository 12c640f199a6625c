"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, parts: int, part: int) -> Column:
    """Whether the checksum of a document's id, written as text, leaves the remainder `part`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, wanted: Column, per_class: int
) -> list[tuple[str, int, float]]:
    """(text, 0 or 1, weight) of about `per_class` documents of each class, chosen by a hash of doc_id.

    `wanted` says which rows of `labels` may be learnt from. The weight is the number of labelled
    documents that one of the sample stands for. Rows without a label or a text are left out; a
    document labelled twice counts as 1 if either label is 1. Only the chosen ids, a bounded
    number, travel to the documents, so their texts are read once and never shuffled.
    """
    known = (
        labels.where(wanted & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    )
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if not counts:
        return []
    share = {k: min(1.0, per_class / n) for k, n in counts.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) / 1e6
    rate = F.when(F.col("_label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0))
    chosen = F.broadcast(known.where(draw < rate))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id")
    return [
        (r["text"], r["_label"], 1 / share[r["_label"]])
        for r in rows.where(F.col("text").isNotNull()).select("text", "_label").collect()
    ]
