"""Vector and archive operators on small rows against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import io
import tempfile

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from chartlake.llm import near_vectors, neighbours, warc

KIND = "vec_id long, embedding array<float>, links string"


def _vectors(seed: int) -> tuple[list[tuple], np.ndarray]:
    draw = np.random.default_rng(seed)
    middles = draw.normal(size=(30, 16))
    rows = np.concatenate([m + draw.normal(size=(8, 16)) * s for m, s in zip(middles, np.linspace(0.02, 0.5, 30))]).astype(np.float32)
    rows[5] = rows[3]
    # Made up for the test: vectors that are null, empty, zero, not finite or too short.
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] * 16, [1.0, 2.0]]
    return [(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(1000 + i, v, "x") for i, v in enumerate(odd)], rows.astype(float)


def _links(matrix: np.ndarray) -> list[tuple[int, int]]:
    """Links and smallest reachable row of each vector, by brute force."""
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(near))
    while True:
        new = np.minimum(label, np.where(near, label, len(near)).min(axis=1))
        if (new == label).all():
            break
        label = new
    return list(zip(near.sum(axis=1).tolist(), label.tolist()))


def test_near_vectors_equal_brute_force(spark):
    rows, matrix = _vectors(1)
    links = _links(matrix)
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, KIND)).collect()}
    assert len(got) == len(rows)
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(links))] == links
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i >= 1000)


@pytest.mark.parametrize("block", [12_288, 150])
def test_near_copies_over_many_cells_all_link(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "CELL", 20)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    draw = np.random.default_rng(4)
    copies = draw.normal(size=16) + draw.normal(size=(300, 16)) * 0.2
    matrix = draw.permutation(np.concatenate([copies, draw.normal(size=(600, 16))])).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, KIND)).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == _links(matrix.astype(float))


def test_neighbours_reach_recall_and_give_exact_scores(spark):
    rows, matrix = _vectors(2)
    matrix[::7] *= 3
    rows = [(i, matrix[i].tolist() if i < len(matrix) else v, x) for i, v, x in rows]
    stored = np.array([np.float32(v) for v in matrix]).astype(float)
    found = neighbours.search(spark.createDataFrame(rows, KIND), F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for query in range(0, len(matrix), 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        product = stored @ stored[query]
        assert np.allclose([r["score"] for r in own], [product[r["vec_id"]] for r in own])
        product[query] = -np.inf
        hits += len({r["vec_id"] for r in own} & set(np.argsort(-product)[:5].tolist()))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
    assert hits / (5 * len(range(0, len(matrix), 20))) >= 0.9


def test_vector_operators_on_empty_tables(spark):
    empty = spark.createDataFrame([], KIND)
    assert near_vectors.near_vectors(empty).count() == 0
    assert neighbours.search(empty, F.col("vec_id") % 20 == 0).count() == 0


def test_vectors_without_an_id_have_rows_of_their_own(spark):
    rows = [(None, [1.0, 0.0], "x"), (None, [1.0, 0.0], "x"), (3, [1.0, 0.0], "x"), (2, [1.0, 0.01], "x")]
    got = sorted(map(tuple, near_vectors.near_vectors(spark.createDataFrame(rows, KIND)).collect()), key=str)
    assert got == [(2, 1, 2, True), (3, 1, 2, False), (None, 0, None, True), (None, 0, None, True)]


def test_archives_give_back_every_page(spark, monkeypatch):
    # Made up for the test: equal pages above and below the size for revisits, a null and a line break in a url.
    pages = [(1, "u1", "é" * 200), (2, "u2", "é" * 200), (3, "u\n3", "short"), (4, "u4", "short"), (5, None, None), (6, "u6", "x" * 3_000_000)]
    folder = tempfile.mkdtemp(prefix="bundles-") + "/run"
    index = warc.write_bundles(warc.mark_revisits(spark.createDataFrame(pages, "page_id long, url string, html string")), folder)
    got = {r["record_id"]: r for r in warc.read_records(index).collect()}
    assert {i: r["refers_to"] for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert got[page_id]["payload"] is None if page_id == 2 else bytes(got[page_id]["payload"]) == body
    for row in index.select("bundle").distinct().collect():
        with open(row["bundle"].removeprefix("file:"), "rb") as file:  # any Zstandard tool can unpack a bundle
            plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1\r\n")
