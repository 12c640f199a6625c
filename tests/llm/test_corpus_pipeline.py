"""Stages of the corpus pipeline on small documents."""

from __future__ import annotations

import os

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    # Made up for the test: texts of numbered words, with repeated and missing ids.
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abcde"}
    rows = [
        (1, text["a"]), (1, text["a"]),
        (2, text["b"]), (2, text["c"]), (3, text["c"] + " more"),
        (None, text["d"]), (None, text["d"]), (4, text["d"]),
        (None, text["e"]), (None, text["e"] + " more"),
        (5, ""), (5, ""), (6, None),
    ]
    docs = spark.createDataFrame([(*row, "web") for row in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], (r["text"] or "-")[:1]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(1, "a"), (2, "b"), (2, "c"), (4, "d"), (None, "e"), (5, "-"), (5, "-"), (6, "-")], key=str)


def test_stages_keep_columns_of_any_name(spark, sf0001):
    # Made up for the test: columns named like those that the stages work with, odd texts and repeated rows.
    long = " ".join(f"word{i}" for i in range(50_000))
    rows = [(1, "A plain text about a river and its towns.", "web"), (2, None, "web"), (3, "", None), (4, long, "book"), (4, long, "book"), (None, "x", "web")]
    names = "doc_id long, text string, source string, _score int, score string, _key int, _s int, mix int, doc int, `a.b` int"
    docs = spark.createDataFrame([(*row, 1, "s", 2, 3, 4, 5, 6) for row in rows], names)
    given = {str(row[:3]) for row in rows}
    for name, stage in corpus_pipeline.STAGES[:4]:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, sf0001)
            assert kept.schema == docs.schema, name
            found = kept.collect()
            assert {tuple(r)[3:] for r in found} <= {(1, "s", 2, 3, 4, 5, 6)} and {str(tuple(r)[:3]) for r in found} <= given
    assert corpus_pipeline.keep_one_of_each(spark, docs, sf0001).count() == 5
    encoded = corpus_pipeline.encode(spark, docs, sf0001).collect()
    assert len(encoded) == len(rows) and encoded[1]["token_ids"] == [] and len(encoded[3]["token_ids"]) > 50_000


def test_filters_follow_the_models(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf0001, "labels.parquet"))
    for stage, rejected in ((corpus_pipeline.keep_good, "quality = 0"), (corpus_pipeline.keep_civil, "toxic = 1")):
        gone = docs.join(stage(spark, docs, sf0001), "doc_id", "left_anti").join(labels, "doc_id")
        assert gone.where(rejected).count() > gone.where(f"NOT {rejected}").count()
