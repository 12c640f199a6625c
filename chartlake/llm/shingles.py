"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

#: Words are runs of bytes other than these; in UTF-8 they never are part of another character.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_draw = np.random.default_rng(20240601)

#: A random number for each byte, A to Z sharing those of a to z.
_BYTE = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]

_BASE, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    gap = _SPACE[data]
    starts = np.nonzero(gap[:-1] & ~gap[1:])[0] + 1
    ends = np.nonzero(~gap[:-1] & gap[1:])[0] + 1
    sizes = ends - starts
    # The sum of byte numbers times powers of an odd base, taken from the start of each word.
    place = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    place[gap] = 0
    powers = _powers(_BASE, int(sizes.max(initial=0)) + 1)
    parts = np.where(gap, np.uint64(0), _BYTE[data] * powers[place])
    hashes = _mixed(np.add.reduceat(parts, starts) + sizes.astype(np.uint64)) if len(starts) else np.empty(0, np.uint64)
    after = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, np.concatenate([[0], after]), side="right")) if len(texts) else np.empty(0, int)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; a shorter text is one shingle, one without words has none."""
    hashes, counts = word_hashes([(t or "").encode("utf-8", "replace") for t in texts])
    whole = hashes.copy()
    for k in range(1, min(width, len(hashes))):
        whole[: len(hashes) - k] = _mixed(whole[: len(hashes) - k] * _STEP + hashes[k:])
    out, start = [], 0
    for n in counts.tolist():
        if n >= width:
            out.append(np.unique(whole[start : start + n - width + 1]))
        elif n:
            one = np.full(1, n, dtype=np.uint64)
            for h in hashes[start : start + n]:
                one = _mixed(one * _STEP + h)
            out.append(one)
        else:
            out.append(np.empty(0, np.uint64))
        start += n
    return out
