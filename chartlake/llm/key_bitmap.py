"""Bitmaps of hashed keys, as the near-duplicate join uses them."""

from chartlake.operators.key_bitmap import BITS, key_bitmaps, with_may_match

__all__ = ["BITS", "key_bitmaps", "with_may_match"]
