"""Bitmaps of hashed keys, which tell most rows without a partner before they are shuffled for a join or a grouping.

A row whose bit isn't set has no partner for certain. The others still need the exact join or grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of all bitmaps together (4 MB), whatever the number of keys. With very many keys more rows stay, which changes no result.
BITS = 1 << 25


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))


def key_bitmaps(table: DataFrame, key: str) -> DataFrame:
    """The bits of a table's keys, dealt over bitmaps of 4 KB."""
    bits = table.select(F.bitmap_bucket_number(_place(key)).alias("bucket"), F.bitmap_bit_position(_place(key)).alias("bit"))
    # Each bitmap is built in one task, so that no task sends one of its own.
    return bits.distinct().repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))


def with_may_match(table: DataFrame, key: str, bitmaps: DataFrame) -> DataFrame:
    """The table with ``may_match``: false where the key is in none of the bitmaps for certain."""
    bit = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (bit % 8).cast("int")) == 1
    marked = table.join(F.broadcast(bitmaps), F.bitmap_bucket_number(_place(key)) == F.col("bucket"), "left")
    return marked.select(*table.columns, F.coalesce(found, F.lit(False)).alias("may_match"))
