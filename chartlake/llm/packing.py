"""Packs documents into training sequences of a fixed length.

A document's token ids, with an end mark, are kept whole where they fit into one sequence and cut into
full pieces and a remainder where they don't. Pieces are placed by best-fit decreasing: longest first,
each into the open sequence with the least room that still holds it. Since only lengths matter, the
placing works on the number of pieces of each length: equal pieces go one after another into the same
sequence until it is full, so whole groups of like sequences are filled in one step. That leaves a plan whose size
depends on the sequence length, not on the number of documents; every task applies it to its own pieces.

Null and empty texts have one piece, the end mark. Repeated rows are packed separately.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.word_tokens import WordEncoder
from chartlake.operators.numbering import ranged_row_number
from chartlake.session import checkpoint_dir

#: Tokens of a sequence, and the id that ends every document.
SEQUENCE, END = 4096, 1

PIECES = "array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"

#: The encoder of this worker process, by vocabulary, so that tasks share what it remembers.
_OWN: dict[str, WordEncoder] = {}


def cut_texts(spark: SparkSession, text: Column, path: str | None = None, size: int = SEQUENCE, with_ids: bool = True) -> Column:
    """The pieces of each text in order, with the CRC-32 of their little-endian ids; `ids` is null without `with_ids`.

    path: a vocabulary file readable where the session was started; by default that of words in TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    shared, name = spark.sparkContext.broadcast(vocabulary), sha256(vocabulary.encode()).hexdigest()

    def cut(column: pa.Array, encoder: WordEncoder) -> pa.Array:
        starts, lengths, sums, ids, ends = [], [], [], [], [0]
        for value in column:
            tokens = np.append(encoder.encode(value.as_py() or ""), np.uint32(END)).astype("<u4")
            for start in range(0, len(tokens), size):
                piece = tokens[start : start + size]
                starts.append(start)
                lengths.append(len(piece))
                sums.append(crc32(piece.tobytes()))
                ids.append(piece.astype(np.int32) if with_ids else None)
            ends.append(len(starts))
        fields = [pa.array(x, pa.int64()) for x in (starts, lengths, sums)] + [pa.array(ids, pa.list_(pa.int32()))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "ids_crc32", "ids"]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _OWN:
            _OWN.clear()
            _OWN[name] = WordEncoder(shared.value)
        for batch in batches:
            yield cut(batch, _OWN[name])

    return F.arrow_udf(run, PIECES).asNondeterministic()(text)


class Room:
    """Open sequences by their remaining room, under a segment tree that finds the tightest fit."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.open: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """Opens `count` sequences, numbered from `first`, that have `room` tokens left."""
        if room and count:
            self.open.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Removes a group with the least room that is at least `length`: its room, first number and count."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):  # up, until a right neighbour has one
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return room, first, count

    def _mark(self, room: int, filled: bool) -> None:
        node = room + self.leaves
        self.filled[node] = filled
        while node > 1:
            node >>= 1
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]


@dataclass
class Plan:
    """Where the pieces of each length go, in runs.

    A run begins with piece number `place` (from 0) of its `length`. It fills sequences from `sequence` on
    with `each` pieces apiece, the first of them at `offset`. Runs are sorted by length and place.
    """

    length: np.ndarray
    place: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset of pieces, given by their length and their number among those as long."""
        run = np.searchsorted(self.length << 44 | self.place, length << 44 | place, side="right") - 1
        ahead = place - self.place[run]
        return self.sequence[run] + ahead // self.each[run], self.offset[run] + ahead % self.each[run] * length


def best_fit(counts: dict[int, int], size: int = SEQUENCE) -> Plan:
    """Best-fit decreasing for `counts[length]` pieces of each length up to `size`."""
    room, runs, opened = Room(size), [], 0
    for length in sorted(counts, reverse=True):
        place, left = 0, counts[length]
        while left:
            found = room.take(length)
            if found is None:  # open as many as the rest needs
                found = size, opened, -(-left // (size // length))
                opened += found[2]
            space, first, count = found
            each = space // length
            full = min(count, left // each)
            rest = 0 if full == count else left - full * each  # what the last sequence gets, fewer than `each`
            runs.append((length, place, first, each, size - space))
            room.add(space - each * length, first, full)
            if rest:
                room.add(space - rest * length, first + full, 1)
            room.add(space, first + full + bool(rest), count - full - bool(rest))
            place += full * each + rest
            left -= full * each + rest
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
    return Plan(*columns)


def place_pieces(pieces: DataFrame, order: list[str], size: int = SEQUENCE) -> DataFrame:
    """The pieces with `sequence_id` and `offset`, their place in it; `length` says how long each is, 1 to `size`.

    `order` names the columns by which pieces of one length are numbered. The pieces are stored once.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    stored = pieces.checkpoint()
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}  # at most `size` rows
    plan = spark.sparkContext.broadcast(best_fit(counts, size))

    def find(length: pa.Array, place: pa.Array) -> pa.Array:
        sequence, offset = plan.value.find(length.to_numpy(zero_copy_only=False), place.to_numpy(zero_copy_only=False) - 1)
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    numbered = ranged_row_number(stored, ["length"], [F.col(c).asc() for c in order], "_place", kind="long")
    found = F.arrow_udf(find, "struct<sequence_id: long, offset: long>")(F.col("length"), F.col("_place"))
    return numbered.withColumn("_found", found).select(*pieces.columns, "_found.sequence_id", "_found.offset")


def pack_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str | None = None, size: int = SEQUENCE, with_ids: bool = True
) -> DataFrame:
    """doc_id, piece (from 0), start, length, ids_crc32, ids, sequence_id and offset of every piece of every document."""
    cut = cut_texts(docs.sparkSession, F.col(text).cast("string"), path, size, with_ids)
    pieces = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(cut).alias("piece", "p")).select("doc_id", "piece", "p.*")
    return place_pieces(pieces if with_ids else pieces.drop("ids"), ["doc_id", "piece"], size)


def fill_sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and the token ids of every sequence; none is longer than the size that it was packed for."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
