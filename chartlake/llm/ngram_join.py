"""Joins documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

The verified join runs on count vectors: a document's shingles are hashed into groups, and the
number in each group makes it a point of an R-tree. The overlap of two documents is at most the
sum of the smaller coordinates, and that with any document below a tree node at most the sum
with the node's upper corner. What this bound lets through is verified on the full sets.

Trees are built for shards of documents that can have partners in common:

1. Documents with equal sets stand as one, so exact copies cost nothing.
2. Two similar sets share one of their first fifth of shingles in hash order. Each document
   lists these as keys.
3. Two similar sets differ in a fifth of their keys at most, give or take chance, for which six
   standard deviations are allowed: a pair just at the limit is missed once in 10^9 cases. So a
   document with fewer shared keys is alone, and of the others' keys the rarest fifth and a
   margin are enough for partners to meet. Boilerplate that many documents share drops out.
4. Documents connected by the keys left form a shard. One too large for a task is dealt in
   blocks, every two of which meet.

Null and empty texts have no shingles and link with nothing. Texts under five words are one
shingle. Rows that repeat a doc_id with another text count as one document that has the links of
all its texts; rows without a doc_id are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.components import connected_components
from chartlake.llm.key_bitmap import key_bitmaps, with_may_match
from chartlake.llm.shingles import shingle_sets
from chartlake.llm.toxicity import chunks
from chartlake.session import checkpoint_dir

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Coordinates of a count vector, points of a tree leaf, and documents of a block.
GROUPS, LEAF, BLOCK = 64, 16, 2000


def _digest(own: np.ndarray) -> bytes:
    return hashlib.blake2b(own.tobytes(), digest_size=16).digest()


def signature(text: Column) -> Column:
    """struct<size: long, digest: string, keys: array<long>>: set size, a digest of the set, its first shingles in hash order."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes, digests, keys = [], [], []
            for texts in chunks(column):
                for own in shingle_sets(texts):
                    n = len(own)
                    sizes.append(n)
                    digests.append(_digest(own) if n else None)
                    keys.append(own[: n - (-(-PERCENT * n // 100)) + 1].view(np.int64) if n else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            flat = np.concatenate([np.empty(0, np.int64), *keys])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["size", "digest", "keys"],
            )

    return F.arrow_udf(run, "struct<size:long,digest:binary,keys:array<long>>").asNondeterministic()(text)


class CountTree:
    """An R-tree over count vectors, packed by size and then by the order of the points."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((points.argmax(axis=1), sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(sizes), LEAF)
        self.levels = [(np.maximum.reduceat(self.points, starts, axis=0), self.sizes[starts], np.maximum.reduceat(self.sizes, starts))]
        while len(self.levels[-1][1]) > LEAF:
            upper, low, high = self.levels[-1]
            starts = np.arange(0, len(low), LEAF)
            self.levels.append((np.maximum.reduceat(upper, starts, axis=0), low[starts], np.maximum.reduceat(high, starts)))

    def near(self, point: np.ndarray, size: int) -> np.ndarray:
        """Rows whose overlap with the point may reach what the similarity needs."""

        def enough(upper: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """100 i >= P (a + b - i) for i at most the sum of minima; the smallest b that may stand there needs least."""
            other = np.maximum(low, -(-PERCENT * size // 100))
            fits = (high >= other) & (PERCENT * low <= 100 * size)
            return fits & ((100 + PERCENT) * np.minimum(upper, point).sum(axis=1) >= PERCENT * (size + other))

        nodes = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            nodes = nodes[enough(*(x[nodes] for x in self.levels[level]))]
            below = len(self.levels[level - 1][1]) if level else len(self.sizes)
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < below]
        sizes = self.sizes[nodes]
        return self.order[nodes[enough(self.points[nodes], sizes, sizes)]]


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest row that it is linked with, directly or through others.

    Rows already connected aren't compared again, so a large group of near copies costs about
    one comparison for each of them.
    """
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(32)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets])
    tree = CountTree(points, sizes)
    for i, own in enumerate(sets):
        if not len(own):
            continue
        rows = tree.near(points[i], sizes[i])
        rows = rows[rows < i]
        while len(rows := rows[label[rows] != label[i]]):
            j, rows = rows[0], rows[1:]
            common = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 100 * common >= PERCENT * (sizes[i] + sizes[j] - common):
                a, b = sorted((label[i], label[j]))
                label[label == b] = a
    return label


def _link_shard(shard: pa.Table) -> pa.Table:
    """Links between the documents of one shard: each to the first of those it is connected with."""
    shard = shard.sort_by("lead")
    sets = shingle_sets(shard["text"].to_pylist())
    same = np.array([_digest(own) == digest for own, digest in zip(sets, shard["digest"].to_pylist(), strict=True)], dtype=bool)
    lead = shard["lead"].to_numpy()[same]
    label = link_sets([own for own, s in zip(sets, same, strict=True) if s])
    moved = label != np.arange(len(label))
    return pa.table({"a": lead[moved], "b": lead[label[moved]]})


def join_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per doc_id: n_shingles, and component_id, the smallest doc_id that links lead to."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    signed = rows.select("doc_id", signature(F.col("text")).alias("s")).select("doc_id", "s.*").checkpoint()
    # The document with the least id leads those with equal sets and stands for them from here on.
    leads = (
        signed.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("lead"), F.count("*").alias("rows"))
        .withColumn("node", F.xxhash64("digest")).checkpoint()
    )
    copied = leads.where("rows > 1")
    # Equal sets have equal keys. Only rows that can have copies are brought together for one of them.
    listing = with_may_match(signed.where("size > 0").select("digest", "keys"), "digest", key_bitmaps(copied, "digest"))
    alone, others = listing.where("not may_match"), listing.where("may_match")
    each = alone.select("digest", "keys").union(others.groupBy("digest").agg(F.any_value("keys")))
    keys = each.select(F.xxhash64("digest").alias("node"), F.size("keys").alias("listed"), F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    margin = 2.4 * F.sqrt("listed") + 1
    shared = (
        keys.join(common, "key").groupBy("node", "listed")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("shared"))
        .where(F.size("shared") >= F.col("listed") * (PERCENT / 100) - margin)
    )
    enough = F.ceil(F.col("listed") * (1 - PERCENT / 100) + margin).cast("int")
    chosen = shared.select("node", F.explode(F.slice("shared", F.lit(1), enough)).alias("k")).select("node", "k.key").checkpoint()
    hubs = chosen.groupBy("key").agg(F.min("node").alias("hub"))
    shards = connected_components(
        chosen.join(hubs, "key").select(F.col("node").alias("a"), F.col("hub").alias("b")).where("a > b").distinct()
    )

    blocks = shards.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = (
        shards.join(blocks, "component").join(leads, "node")
        .select("lead", "digest", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("lead", "digest", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .checkpoint()
    )
    # Most texts are in no shard; they stay where they are.
    texts = with_may_match(rows, "doc_id", key_bitmaps(members, "lead")).where("may_match")
    links = (
        texts.join(members, F.col("doc_id") == F.col("lead")).select("lead", "digest", "text", "component", "i", "j")
        .groupBy("component", "i", "j").applyInArrow(_link_shard, "a long, b long")
    )
    equal = signed.select("doc_id", "digest").join(copied, "digest").select(F.col("doc_id").alias("a"), F.col("lead").alias("b"))
    found = connected_components(equal.where("a > b").union(links))
    sizes = signed.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
    return sizes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
