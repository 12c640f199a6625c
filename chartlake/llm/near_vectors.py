"""Near-duplicate vectors by spherical k-means and blocked cosine products.

Cells are fitted on a bounded sample. Every vector lives in its nearest cell and visits each earlier
cell that can hold a vector it links with, so that all linked pairs meet, and meet in one cell. In a
cell the residents are compared with residents and visitors by cosine in double precision, block by
block. A block returns for each vector the number of its links, and ties linked vectors to one of
them, never all pairs. Vectors without clusters visit nearly all cells; then the products grow with
the square of the rows.

Equal vectors stand as one and count as many, so a vector that very many rows share costs nothing.
Null, zero and non-finite vectors link with nothing and are kept. Rows that repeat a vec_id with
the same vector count as one; with different vectors the id has the links of all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from chartlake.llm.components import connected_components
from chartlake.llm.vectors import matrix, usable, vector_sample
from chartlake.session import checkpoint_dir

#: Vectors of the sample that k-means is fitted on, vectors of a cell on average, and cells at most.
SAMPLE, CELL, CELLS = 20_000, 8_000, 2_048

#: Vectors of a block.
BLOCK = 12_288


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Unit vectors in the middle of the cells. A cell that runs empty keeps its middle."""
    draw = np.random.default_rng(seed)
    middles = vectors[draw.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ middles.T).argmax(axis=1)
        sums = np.zeros_like(middles)
        np.add.at(sums, nearest, vectors)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        middles = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), middles)
    return middles


def cells_to_meet(unit: np.ndarray, middles: np.ndarray, cosine: float) -> list[list[int]]:
    """For each unit vector its nearest cell, last, and before it the earlier cells it has to visit.

    The plane between two middles parts their cells. A vector at an angle of at most a from one
    beyond the plane has a distance of at most sin(a) from it.
    """
    reach = np.sqrt(max(1 - cosine**2, 0)) if cosine > 0 else np.inf
    square = (middles**2).sum(axis=1)
    # Rounding can take 1e-8 from the distance of two close middles.
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * middles @ middles.T, 0)) + 1e-7
    cells = []
    for start in range(0, len(unit), 1024):
        product = unit[start : start + 1024] @ middles.T
        home = product.argmax(axis=1)
        meets = product.max(axis=1, keepdims=True) - product <= reach * apart[home]
        cells += [np.nonzero(some[: own + 1])[0].tolist() for some, own in zip(meets, home, strict=True)]
    return cells


def link_block(
    left: np.ndarray, right: np.ndarray, same: np.ndarray, weights: tuple[np.ndarray, np.ndarray], cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For residents (left) and members (right) the weighted number of links to the other side, and a common label if linked.

    same: the row of each resident among the members, -1 without. Labels are member rows and
    spread along the links until nothing changes.
    """
    count, back = np.zeros(len(left), dtype=np.int64), np.zeros(len(right), dtype=np.int64)
    rows, columns = [], []
    label = np.arange(len(right))
    own = np.full(len(left), len(right))
    for start in range(0, len(left), 512):
        near = left[start : start + 512] @ right.T >= cosine
        some = same[start : start + 512]
        near[np.nonzero(some >= 0)[0], some[some >= 0]] = False
        linked = np.nonzero(near.any(axis=1))[0]
        near = near[linked]
        count[start + linked] = near @ weights[1]
        back += weights[0][start + linked] @ near
        rows.append(start + linked)
        columns.append(np.packbits(near, axis=1))
    row, bits = np.concatenate(rows), np.concatenate(columns) if rows else np.empty((0, 0), np.uint8)
    changed = True
    while changed:
        changed = False
        for i, packed in zip(row.tolist(), bits, strict=True):
            to = np.nonzero(np.unpackbits(packed, count=len(right)))[0]
            if same[i] >= 0:
                to = np.append(to, same[i])
            low = min(own[i], label[to].min())
            if own[i] != low or (label[to] != low).any():
                own[i] = label[to] = low
                changed = True
    return count, back, np.concatenate([own, label])


def near_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vec_id: n_links, component_id (the smallest vec_id that links lead to) and kept.

    A vector without an id can't be named by others: it gets a row of its own, without links, and is kept.
    """
    checkpoint_dir(vectors.sparkSession)
    kind = "array<float>" if vectors.schema[vector].dataType == ArrayType(FloatType()) else "array<double>"
    rows = vectors.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast(kind).alias("v"))
    good = rows.where(usable(F.col("v"))).distinct()
    single = good.groupBy("v").agg(F.min("id").alias("lead"), F.count("*").alias("copies")).checkpoint()
    sample = vector_sample(single, "lead", "v", SAMPLE)
    count = single.count()
    middles = spherical_kmeans(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(CELLS, -(-count // CELL))) if count else sample
    width = middles.shape[1]

    def place(column: pa.Array) -> pa.Array:
        """The cells of each vector, its own last; vectors of another length than the sample's stand alone."""
        found = np.full(len(column), None)
        fits = np.array(column.value_lengths()) == width
        if fits.any():
            own = matrix(column.filter(pa.array(fits)))
            cells = cells_to_meet(own / np.linalg.norm(own, axis=1, keepdims=True), middles, cosine)
            for row, some in zip(np.nonzero(fits)[0], cells, strict=True):
                found[row] = some
        return pa.array(found, pa.list_(pa.int32()))

    placed = single.withColumn("cells", F.arrow_udf(place, "array<int>").asNondeterministic()("v")).checkpoint()
    members = placed.select("lead", "copies", "v", F.explode("cells").alias("cell"), (F.col("cell") == F.array_max("cells")).alias("lives"))
    # A large cell is dealt in blocks: each block of residents meets each block of members.
    sizes = members.groupBy("cell").agg(
        F.ceil(F.count_if("lives") / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("all")
    ).where("homes > 0")
    dealt = members.join(F.broadcast(sizes), "cell")
    draw = F.xxhash64("v", F.lit(29))
    every = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    here = dealt.where("lives").select("cell", F.pmod(draw, "homes").cast("int").alias("i"), every("all").alias("j"), "lead", "copies", "v", F.lit(True).alias("home"), "lives")
    there = dealt.select("cell", every("homes").alias("i"), F.pmod(draw, "all").cast("int").alias("j"), "lead", "copies", "v", F.lit(False).alias("home"), "lives")

    def compare(group: pa.Table) -> pa.Table:
        home = group["home"].to_numpy()
        lead, copies, own = group["lead"].to_numpy(), group["copies"].to_numpy(), matrix(group["v"])
        unit = own / np.linalg.norm(own, axis=1, keepdims=True)
        at = {v.tobytes(): k for k, v in enumerate(own[~home])}
        same = np.array([at.get(v.tobytes(), -1) for v in own[home]], dtype=int)
        if not home.any() or home.all():
            return pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "hub": pa.array([], pa.int64())})
        links, back, label = link_block(unit[home], unit[~home], same, (copies[home], copies[~home]), cosine)
        ids = np.concatenate([lead[home], lead[~home]])
        hub = np.concatenate([lead[~home], [-1]])[label]
        # Residents have their links from the rows; visitors meet the residents here only.
        links = np.concatenate([links, np.where(group["lives"].to_numpy()[~home], 0, back)])
        told = (links > 0) | (hub != ids) & (label < (~home).sum())
        return pa.table({"id": ids[told], "links": links[told], "hub": hub[told]})

    found = here.union(there).groupBy("cell", "i", "j").applyInArrow(compare, "id long, links long, hub long").checkpoint()
    equal = good.join(single.select("v", "lead", "copies"), "v").select("id", "lead", "copies")
    linked = connected_components(
        found.where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
        .union(equal.where("id != lead").select("id", "lead")).distinct()
    )
    counts = (
        equal.join(found.groupBy(F.col("id").alias("lead")).agg(F.sum("links").alias("links")), "lead", "left")
        .groupBy("id").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"))
    )
    component = F.coalesce("component", "id")
    nameless = vectors.where(F.col(vec_id).isNull()).selectExpr(
        "CAST(NULL AS BIGINT) AS vec_id", "0L AS n_links", "CAST(NULL AS BIGINT) AS component_id", "true AS kept"
    )
    return (
        rows.select("id").distinct().join(counts, "id", "left").join(linked, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
        .union(nameless)
    )
