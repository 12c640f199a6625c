"""Nearest neighbours by inner product with a permutation index.

A few hundred vectors serve as pivots. Every vector is represented by the order of its nearest
pivots, and posted in the inverted file of each of them with its place in that order. A query
reads the files of its own nearest pivots only: by the places found there candidates are ranked
by footrule distance, and the best share of them is ranked again by the true inner product.

Long vectors can have a large inner product with a query far away. So each vector gets one more
component that brings all to one length; then the nearest is that with the largest product.

All vectors are indexed and every query meets all of them, in blocks. Vectors that are null,
zero, of another length than most or with null or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.vectors import matrix, usable, vector_sample

#: Pivots, how many of them represent a vector, and the share of a block that is ranked again.
PIVOTS, PREFIX, AGAIN = 512, 64, 0.25

#: Vectors and queries that meet in a task.
BLOCK, QUERIES = 8192, 4096


class PermutationIndex:
    """The inverted files of one block of vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, longest: float):
        self.vectors, self.pivots, self.longest = vectors, pivots, longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        near = self.nearest(vectors @ pivots[:, :-1].T + rest[:, None] * pivots[:, -1])
        rows = np.repeat(np.arange(len(vectors)), near.shape[1])
        place = np.tile(near.shape[1] - np.arange(near.shape[1]), len(vectors))
        order = np.argsort(near.ravel(), kind="stable")
        self.rows, self.places = rows[order], place[order].astype(np.int32)
        self.ends = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    @staticmethod
    def nearest(products: np.ndarray) -> np.ndarray:
        """The nearest pivots of each row, nearest first."""
        return np.argsort(-products, axis=1, kind="stable")[:, :PREFIX]

    def candidates(self, query: np.ndarray, most: int) -> np.ndarray:
        """The rows of least footrule distance, all those that tie with the last included.

        Pivots outside an order count as one place behind it. Then the distance falls by twice
        the smaller of the two places, counted from the end, for each pivot that both orders have.
        """
        common = np.zeros(len(self.vectors), dtype=np.int32)
        near = self.nearest((query @ self.pivots[:, :-1].T)[None])[0]
        for place, pivot in enumerate(near):
            own = slice(self.ends[pivot], self.ends[pivot + 1])
            common[self.rows[own]] += np.minimum(self.places[own], len(near) - place)
        if most >= len(common):
            return np.arange(len(common))
        return np.nonzero(common >= np.partition(common, -most)[-most])[0]


def search(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest of each query, ties to the smaller vec_id.

    A query's candidates are all rows with another id than its own.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    rows = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    sample = vector_sample(rows, "id", "v", PIVOTS)
    width = sample.shape[1]
    rows = rows.where(F.size("v") == width)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    facts = rows.agg(F.count("*").alias("n"), F.count_if("q").alias("q"), F.max(length).alias("longest")).first()
    longest = facts["longest"] or 0.0
    pivots = np.hstack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))[:, None]])
    blocks, parts = (max(1, -(-facts[c] // size)) for c, size in (("n", BLOCK), ("q", QUERIES)))

    def meet(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, all_vectors = group["id"].to_numpy(), matrix(group["v"])
        own, found = ids[~asks], all_vectors[~asks]
        out = []
        if len(own):
            index = PermutationIndex(found, pivots, longest)
            for query_id, query in zip(ids[asks], all_vectors[asks], strict=True):
                some = index.candidates(query, max(4 * k, int(AGAIN * len(own))))
                some = some[own[some] != query_id]
                score = found[some] @ query
                best = np.lexsort((own[some], -score))[:k]
                out.append((np.full(len(best), query_id), own[some][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    mixed = F.xxhash64("id")
    stored = rows.select("id", "v", F.lit(False).alias("asks"), F.pmod(mixed, F.lit(blocks)).cast("int").alias("block"), each(parts).alias("part"))
    asked = rows.where("q").select("id", "v", F.lit(True).alias("asks"), each(blocks).alias("block"), F.pmod(mixed, F.lit(parts)).cast("int").alias("part"))
    near = stored.union(asked).groupBy("block", "part").applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
