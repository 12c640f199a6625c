"""Draws the documents that most resemble a target text collection.

Documents and target texts are compared by hashed runs of words. A run that is commoner in the
target than in the corpus speaks for a document; the mean over its runs is the document's weight.
Gumbel noise on the weights makes taking the highest scores a draw without replacement in proportion
to the exponentiated weights.

Words are runs of digits, letters a to z and characters beyond ASCII, A to Z being lower-cased; between
two words of a text counts one space. A run's bucket is the CRC-32 of its bytes. Every text is read once,
noting the CRC of all that came before each word's start and end; the CRC of any run follows from those
two, since shifting a CRC by n bytes is a linear map over GF(2).

Null and empty texts have no words, weigh 0 and can't be drawn unless `least_words` is 0. Repeated rows
count and are drawn separately. An id that is missing is drawn as if it were an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.numbering import ranged_row_number
from chartlake.session import checkpoint_dir

#: Characters of text that are hashed at a time.
CHUNK_CHARS = 1_000_000

#: Maps every byte to itself, its lower case, or a space where it belongs to no word.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _apply(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The product of a 32 by 32 bit matrix, given by its columns, with 32-bit vectors."""
    out = np.zeros_like(values)
    for bit in range(32):
        out ^= np.where(values >> np.uint32(bit) & np.uint32(1), columns[bit], np.uint32(0))
    return out


def _shift_tables() -> np.ndarray:
    """tables[k, j, v]: byte j of a CRC, being v, shifted by 2^k bytes."""
    # Shifting by one zero byte: eight steps of the reflected CRC-32 polynomial.
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        columns = columns >> np.uint32(1) ^ np.where(columns & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    byte = np.arange(256, dtype=np.uint32)
    tables = []
    for _ in range(31):
        tables.append([_apply(columns, byte << np.uint32(8 * j)) for j in range(4)])
        columns = _apply(columns, columns)
    return np.array(tables)


_SHIFT = _shift_tables()


def shift(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What each CRC adds to that of the `size` bytes that follow."""
    crc = crc.copy()
    for power, table in enumerate(_SHIFT[: int(size.max(initial=0)).bit_length()]):
        (rows,) = np.nonzero(size >> power & 1)
        c = crc[rows]
        crc[rows] = table[0][c & 255] ^ table[1][c >> 8 & 255] ^ table[2][c >> 16 & 255] ^ table[3][c >> 24]
    return crc


def run_hashes(texts: list[bytes], least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from `least` to `most` words: the CRC-32 of every run of so many words and its text's number."""
    words = [text.translate(_WORD_BYTES).split() for text in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    total = int(counts.sum())
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.fromiter((len(word) for w in words for word in w), np.int64, total)
    # The texts are read as one, a space after every word, so one scan gives all running CRCs.
    crc = 0
    ends = np.fromiter((crc := crc32(b" " + word, crc) for w in words for word in w), np.uint32, total)
    before = np.concatenate([np.zeros(min(1, total), np.uint32), ends[:-1]])
    starts = shift(before, np.ones(total, np.int64)) ^ np.uint32(crc32(b" "))
    end_at = np.cumsum(sizes + 1)
    start_at = end_at - sizes
    for length in range(least, most + 1):
        first = np.arange(max(0, total - length + 1))
        last = first + length - 1
        first = first[owner[first] == owner[last]]
        last = first + length - 1
        yield ends[last] ^ shift(starts[first], end_at[last] - start_at[first]), owner[first]


def _chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of an Arrow column, null ones empty, in lists of bounded length."""
    chunk: list[bytes] = []
    held = 0
    for text in column:
        chunk.append((text.as_py() or "").encode())
        held += len(chunk[-1])
        if held > CHUNK_CHARS:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def bucket_counts(texts: DataFrame, text: str, runs: tuple[int, int], buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                for hashes, _ in run_hashes(chunk, *runs):
                    found += np.bincount(hashes % buckets, minlength=buckets)
        (used,) = np.nonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share of the target and of the corpus, rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, runs: tuple[int, int]) -> Column:
    """struct<n_words, n_features, weight>: the mean gain over a text's runs of words, rounded down; 0 without any."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = []
            for chunk in _chunks(column):
                words, features, total = (np.zeros(len(chunk), np.int64) for _ in range(3))
                for length, (hashes, owner) in enumerate(run_hashes(chunk, 1, runs[1]), 1):
                    if length == 1:
                        words += np.bincount(owner, minlength=len(chunk))
                    if length >= runs[0]:
                        features += np.bincount(owner, minlength=len(chunk))
                        np.add.at(total, owner, gains[hashes % len(gains)])
                parts.append((words, features, total // np.maximum(features, 1)))
            columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return F.arrow_udf(run, "struct<n_words: long, n_features: long, weight: long>").asNondeterministic()(text)


def resample(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 10,
    runs: tuple[int, int] = (1, 1), buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; the drawn ones have a rank, from 1.

    `percent` of the documents with at least `least_words` words are drawn, by the highest score, ties
    to the smaller id. Runs have runs[0] to runs[1] words. `target` has its texts in a column of the same name.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text, runs, buckets), bucket_counts(target, text, runs, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = docs.select(F.col(doc_id).alias("doc_id"), weigh(F.col(text).cast("string"), gains, runs).alias("w")).select(
        "doc_id", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"), (F.col("w.n_words") >= least_words).alias("eligible")
    ).checkpoint()
    draws = scored.where("eligible").count() * percent // 100
    ranked = ranged_row_number(scored, ["eligible"], [F.col("score").desc(), F.col("doc_id").asc()], "place", kind="long")
    return ranked.select(
        "doc_id", "n_features", "weight", "score",
        F.when(F.col("eligible") & (F.col("place") <= draws), F.col("place")).alias("rank"),
    )
