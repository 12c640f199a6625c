"""Byte-level byte-pair encoding and decoding of text columns.

A text is cut into pieces by the vocabulary's split pattern and every piece is encoded on its
own. Within a piece a segment tree over the byte positions holds the lowest rank of any
neighbouring pair, leftmost first; a merge changes three positions and so costs a logarithmic
number of steps, which keeps pieces of many thousand bytes cheap.

Null and empty texts encode to no ids. Ids decode to the exact UTF-8 bytes of the text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits a text into contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded words and pieces kept by a worker. The half learnt first is dropped when there are more,
#: which changes no result.
MEMORY_WORDS = 250_000

#: Characters of text encoded at a time, so that a worker holds few new words at once.
CHUNK_CHARS = 250_000

#: Tokens decoded at a time.
DECODED_AT_ONCE = 500_000

_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Merges:
    """Merges the pairs of many pieces at once, one segment tree per piece.

    A tree's leaf i holds the rank of the pair that begins at byte i, with i in its low bits, so
    the root names the leftmost pair of lowest rank. Trees of one size stand in one array; each
    step merges one pair in every piece that still has one and repairs the three paths it touched.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, which is also the id of what it merges to; _NONE without one."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NONE)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as packed 32-bit integers. Pieces must not be empty."""
        sizes = np.array([len(p) for p in pieces])
        depth = np.array([max(1, (len(p) - 1).bit_length()) for p in pieces])
        out: list[bytes] = [b""] * len(pieces)
        for levels in np.unique(depth):
            (rows,) = np.nonzero(depth == levels)
            step = max(1, (1 << 16) >> int(levels))  # arrays that stay in the processor's cache
            for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                self._merge([pieces[i] for i in some], sizes[some], int(levels), some, out)
        return out

    def _merge(self, pieces: list[bytes], size: np.ndarray, levels: int, rows: np.ndarray, out: list[bytes]) -> None:
        width, count = 1 << levels, len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        kind = np.int32 if levels < 13 else np.int64
        none = np.iinfo(kind).max
        token = self.byte[raw]
        live = np.arange(width) < size[:, None]
        position = np.arange(width + 1, dtype=np.int64)
        following, previous = np.tile(position + 1, (count, 1)), np.tile(position - 1, (count, 1))
        tree = np.full((count, 2 * width), none, dtype=kind)
        rank = self.rank(token[:, :-1], token[:, 1:])
        tree[:, width : 2 * width - 1] = np.where((rank < _NONE) & live[:, 1:], rank << levels | position[: width - 1], none)
        for level in range(levels - 1, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        (k,) = np.nonzero(tree[:, 1] < none)
        while len(k):
            best = tree[k, 1].astype(np.int64)
            at = best & (width - 1)
            gone = following[k, at]
            end = following[k, gone]
            token[k, at] = best >> levels
            live[k, gone] = False
            following[k, at] = end
            previous[k, end] = at
            before = previous[k, at]
            after = self.rank(token[k, at], token[k, np.minimum(end, width - 1)])
            ahead = self.rank(token[k, before], token[k, at])
            tree[k, width + gone] = none
            tree[k, width + at] = np.where((end < size[k]) & (after < _NONE), after << levels | at, none)
            has = before >= 0
            tree[k[has], width + before[has]] = np.where(ahead < _NONE, ahead << levels | before, none)[has]
            paths = np.stack([gone, at, np.where(has, before, at)]) + width
            for _ in range(levels):
                paths >>= 1
                tree[k, paths] = np.minimum(tree[k, 2 * paths], tree[k, 2 * paths + 1])
            k = k[tree[k, 1] < none]
        ids = token[live].astype(np.int32).tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        start = 0
        for row, end in zip(rows.tolist(), ends.tolist(), strict=True):
            out[row] = ids[start:end]
            start = end


def _trimmed(memory: dict[str, bytes]) -> dict[str, bytes]:
    """The memory, without its older half once it holds more than MEMORY_WORDS entries."""
    return memory if len(memory) <= MEMORY_WORDS else dict(islice(memory.items(), len(memory) // 2, None))


class Encoder:
    """Encodes texts and remembers the ids of the words and pieces it has met.

    Words are the stretches between single spaces. The split pattern always cuts before a space
    that stands between two other characters, so such a stretch, with its leading space, encodes
    the same in every text. Ids are kept as packed 32-bit integers.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split, self.merge = ranks, regex.compile(pattern).findall, Merges(ranks)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn(self, found: Iterable[str]) -> None:
        """Encodes the pieces that are new."""
        known = self.pieces
        new = list({piece for piece in found if piece not in known})
        raw = [piece.encode("utf-8") for piece in new]
        whole = [self.ranks.get(r) for r in raw]
        merged = iter(self.merge([r for r, rank in zip(raw, whole, strict=True) if rank is None]))
        for piece, rank in zip(new, whole, strict=True):
            self.pieces[piece] = next(merged) if rank is None else rank.to_bytes(4, sys.byteorder)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; none for a null or an empty one."""
        known = self.words = _trimmed(self.words)
        self.pieces = _trimmed(self.pieces)
        cut = [(text or "").split(" ") for text in texts]
        new = {word for words in cut for word in words[1:] if word not in known}
        plain = {w: self.split(" " + w) for w in new if w and not w[0].isspace() and not w[-1].isspace()}
        irregular = new.difference(plain)
        firsts = []
        for i, words in enumerate(cut):
            if words[0][-1:].isspace() or irregular and not irregular.isdisjoint(words[1:]):
                cut[i] = [texts[i]]  # some white space is longer than one space
            firsts.append(self.split(cut[i][0]))
        self._learn(chain(chain.from_iterable(plain.values()), chain.from_iterable(firsts)))
        piece, word = self.pieces.__getitem__, self.words.__getitem__
        self.words.update((w, b"".join(map(piece, pieces))) for w, pieces in plain.items())
        return [b"".join(chain(map(piece, first), map(word, words[1:]))) for first, words in zip(firsts, cut, strict=True)]

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text of an Arrow array, worked through in chunks of bounded length."""
        packed: list[bytes] = []
        chunk: list[str | None] = []
        held = 0
        for text in texts:
            chunk.append(text.as_py())
            held += len(chunk[-1] or "")
            if held > CHUNK_CHARS:
                packed += self.encode(chunk)
                chunk, held = [], 0
        packed += self.encode(chunk)
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


#: The encoder of this worker process, by vocabulary, so that tasks share what it remembers.
_OWN: dict[str, Encoder] = {}


def _digest(ranks: dict[bytes, int], pattern: str) -> str:
    return hashlib.sha256(pattern.encode() + b"".join(b"%d %b\n" % (r, t) for t, r in ranks.items())).hexdigest()


class Tokenizer:
    """Column expressions for one vocabulary; the ranks travel to the tasks as a broadcast."""

    def __init__(self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN):
        """path: a rank file readable where the session was started; by default the multilingual one in TOKENIZER_DIR."""
        ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
        self._ranks, self._pattern, self._name = spark.sparkContext.broadcast(ranks), pattern, _digest(ranks, pattern)

    def encode(self, text: Column) -> Column:
        """array<int>: the ids of the text, none for a null or an empty one."""
        shared, pattern, name = self._ranks, self._pattern, self._name

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if name not in _OWN:
                _OWN.clear()
                _OWN[name] = Encoder(shared.value, pattern)
            yield from map(_OWN[name].encode_column, batches)

        return F.arrow_udf(run, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """binary: the bytes that the ids stand for; null ids are an error, null arrays give no bytes."""
        shared = self._ranks

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = [b""] * (max(shared.value.values()) + 1)
            for token, rank in shared.value.items():
                tokens[rank] = token
            sizes = np.array([len(token) for token in tokens])
            tokens = np.array(tokens, dtype=object)
            for lists in batches:
                counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                data = b"".join(b"".join(tokens[flat[i : i + DECODED_AT_ONCE]].tolist()) for i in range(0, len(flat), DECODED_AT_ONCE))
                written = np.concatenate([[0], np.cumsum(sizes[flat])])
                ends = written[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                yield pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])

        return F.arrow_udf(run, "binary").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """The rows with their ids appended; a column already named so is replaced."""
    return docs.withColumn(ids, tokenizer.encode(F.col(text).cast("string")))
