"""The trie of conversations: every distinct beginning, who shares it, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that begin so. Digests
of all beginnings stand for them, so texts never leave the task that reads them. A count-min sketch shows
which beginnings can be shared. The first unshared one of a conversation, and all that follow it, are
nodes of their own and are written where they are; only the digests before it are grouped exactly.

Sums over subtrees need no walk through the tree. The first member of a node owns it, and a conversation
owns the last part of its own path. So each sum over a node's subtree is a sum over its members: of the
turns that they don't own, of the children that they do, of the leaves that they do.

A null role or text counts as an empty one, and a null list of turns as no turns. Conversations of one id
count separately. A missing id comes first and isn't listed among those that end at a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.prefix_screen import flat_digests, may_repeat, repeated_counters
from chartlake.session import checkpoint_dir

#: Ids that are gathered into one text before the texts of a node meet in one task.
IDS_AT_ONCE = 4096

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def digest_beginnings(conversations: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """conv_id, keys and read: for no turn, the first, the first two and so on, a digest and the bytes of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            said = lists.flatten()
            roles, texts = said.field(0).to_pylist(), said.field(1).to_pylist()
            keys, read, at = [], [], 0
            for count in lists.value_lengths().fill_null(0).to_pylist():
                state, size = blake2b(digest_size=16), 0
                keys.append([state.digest()])
                read.append([0])
                for role, text in zip(roles[at : at + count], texts[at : at + count], strict=True):
                    role, text = (role or "").encode(), (text or "").encode()
                    state.update(b"%d %d " % (len(role), len(text)) + role + text)
                    size += len(text)
                    keys[-1].append(state.digest())
                    read[-1].append(size)
                at += count
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.list_(pa.binary())), pa.array(read, pa.list_(pa.int64()))], ["conv_id", "keys", "read"]
            )

    said = F.transform(turns, lambda t: F.struct(t["role"].cast("string").alias("role"), t["text"].cast("string").alias("text")))
    rows = conversations.select(F.col(conv_id).cast("long").alias("conv_id"), said.alias("turns"))
    return rows.mapInArrow(run, "conv_id long, keys array<binary>, read array<long>")


def list_digests(ends: DataFrame) -> DataFrame:
    """key and the SHA-256 of its conv_ids in decimal, ascending, joined by commas.

    Ids are sorted over all tasks and gathered into texts first, so one task meets few rows of a common key
    and holds one text at a time.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []

        def text() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": [key], "first": [ids[0]], "last": [ids[-1]], "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for k, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if ids and (k != key or len(ids) == IDS_AT_ONCE):
                    yield text()
                    ids = []
                key = k
                ids.append(i)
        if ids:
            yield text()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if k == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = k, sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in done], "ends_sha256": [d for _, d in done]}, DIGESTS)
        if state:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]}, DIGESTS)

    DIGESTS = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ids = ends.where("conv_id IS NOT NULL").repartitionByRange(parts, "key", "conv_id").sortWithinPartitions("key", "conv_id")
    texts = sorted_ids.mapInArrow(gather, "key binary, first long, last long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first", "last").mapInArrow(digest, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node, named by its smallest member; `turns` is an array of structs with `role` and `text`.

    conv_id, depth, parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (bytes of text in its subtree that needn't be read again) and ends_sha256 (digest of the ids
    of those members that have no further turn).
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    paths = digest_beginnings(conversations, conv_id, turns).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    beginnings = paths.agg(F.sum(F.size("keys"))).first()[0] or 0
    again = spark.sparkContext.broadcast(repeated_counters(paths, "keys", beginnings))

    def shared_part(lists: pa.Array) -> pa.Array:
        """How many of the first beginnings can be shared."""
        repeat = may_repeat(flat_digests(lists), again.value).tolist()
        out, at = [], 0
        for count in lists.value_lengths().to_pylist():
            mine = repeat[at : at + count]
            out.append(mine.index(False) if False in mine else count)
            at += count
        return pa.array(out, pa.int32())

    # `turns` counts a conversation's turns; beginnings with fewer than `shared` turns go to exact grouping.
    screened = paths.withColumn("turns", F.size("keys") - 1).withColumn("shared", F.arrow_udf(shared_part, "int")(F.col("keys")))
    suspects = screened.select("conv_id", "row", "turns", F.posexplode(F.slice("keys", 1, F.col("shared"))).alias("depth", "key"))
    nodes = suspects.groupBy("key").agg(
        F.min(F.struct("conv_id", "row")).alias("first"), F.min("depth").alias("depth"), F.count("*").alias("n"),
        F.max(F.col("turns") > F.col("depth")).alias("inner"),
    ).checkpoint()
    owned = nodes.groupBy(F.col("first.row").alias("row")).agg(F.min("depth").alias("from"), F.max(~F.col("inner")).alias("leaf"))
    alone = F.col("shared") <= F.col("turns")
    owners = screened.join(owned, "row", "left").select(
        "row", "conv_id", "keys", "read", "turns", "shared", F.coalesce("from", "shared").alias("owns"),
        (alone | F.coalesce("leaf", F.lit(False))).alias("leaf"),
    )
    # The parent of the first node that a conversation owns belongs to another one. Parents with over a thousandth of
    # all beginnings, fewer than a thousand, are sent to every task; the others are joined by key.
    common = nodes.where(F.col("n") * 1000 > beginnings).select(F.col("key").alias("above"), F.col("first.conv_id").alias("common"), F.lit(True).alias("known"))
    others = nodes.select(F.col("key").alias("above"), F.col("first.conv_id").alias("other"))
    has_parent = (F.col("owns") > 0) & (F.col("owns") <= F.col("turns"))
    own_key = F.sha2(F.col("row").cast("string").cast("binary"), 256).cast("binary")  # finds nothing and is spread evenly
    above = owners.withColumn("above", F.when(has_parent, F.get("keys", F.col("owns") - 1))).join(F.broadcast(common), "above", "left")
    above = above.withColumn("above", F.when(has_parent & F.col("known").isNull(), F.col("above")).otherwise(own_key)).join(others, "above", "left")
    linked = above.select(
        "row", "conv_id", "keys", "read", "turns", "shared", "owns", "leaf", F.when(F.col("known"), F.col("common")).otherwise(F.col("other")).alias("above")
    ).checkpoint()

    depth = F.col("depth")
    parent = F.when(depth == 0, F.lit(None)).when(depth == F.col("owns"), F.col("above")).otherwise(F.col("conv_id"))
    before = F.when(depth > 0, F.get("read", depth - 1)).otherwise(0)
    members = linked.select("*", F.posexplode(F.slice("keys", 1, F.col("shared"))).alias("depth", "key")).select(
        "key", "depth", F.struct("conv_id", "row", parent.alias("parent")).alias("member"),
        F.when(depth < F.col("owns"), F.get("read", F.col("owns") - 1) - before).otherwise(0).alias("saved"),
        ((F.col("owns") <= depth + 1) & (depth < F.col("turns"))).cast("long").alias("child"), F.col("leaf").cast("long").alias("leaf"),
    )
    grouped = members.groupBy("key").agg(
        F.min("member").alias("first"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    ends = list_digests(linked.where(~alone).select(F.element_at("keys", -1).alias("key"), "conv_id"))
    nothing = F.lit(sha256(b"").hexdigest())
    shared = grouped.join(ends, "key", "left").select(
        F.col("first.conv_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("first.parent").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
    tails = linked.where(alone).withColumn("depth", F.explode(F.sequence("shared", "turns")))
    last = depth == F.col("turns")
    tails = tails.select(
        "conv_id", depth.cast("long").alias("depth"), parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(last & F.col("conv_id").isNotNull(), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return shared.unionByName(tails)
