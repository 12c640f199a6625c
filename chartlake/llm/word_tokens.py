"""Token ids of texts by a lower-case vocabulary of words, as the `tokenizers` library gives them.

The vocabulary composes accents, lower-cases, cuts a text into words and merges each word's bytes.
White space only ends words, so the stretches between single spaces encode alike in every text: each
is cut into words once, each word is merged once by the library, and both are remembered.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer

#: Cuts a lower-case text into contractions, words, digits and symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Marks that often follow a word; such a stretch is cut without the pattern.
MARKS = frozenset(".,;:!?")

#: Stretches and words kept by a worker. The half learnt first is dropped when there are more, which changes no result.
MEMORY_WORDS = 800_000

#: Up to this letter no accents have to be composed, and Python and the library agree on lower case and on what
#: a letter is. Stretches with later characters are left to the library as a whole.
LAST_LATIN = "\u024f"

# Byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _PRINTABLE]
_WRITTEN = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class Memory(dict):
    """What `make` gives for each key that was asked for."""

    def __init__(self, make: Callable[[str], bytes], items: Iterable[tuple[str, bytes]] = ()):
        super().__init__(items)
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value

    def trimmed(self) -> Memory:
        """The same, without the older half once there are more than MEMORY_WORDS entries."""
        return self if len(self) <= MEMORY_WORDS else Memory(self.make, islice(self.items(), len(self) // 2, None))


class WordEncoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        """vocabulary: the content of the JSON file."""
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.merge, self.split = self.tokenizer.model.tokenize, regex.compile(WORD_PATTERN).findall
        self.known = Memory(self._ids)

    def _merged(self, word: str) -> bytes:
        written = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(_WRITTEN)
        return array("I", [token.id for token in self.merge(written)]).tobytes()

    def _ids(self, text: str) -> bytes:
        """The packed ids of a stretch, put together from those of its words; a word is a stretch as well."""
        if not text.isascii() and max(text) > LAST_LATIN:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        low = text.lower()
        if low.isalpha():
            return self._merged(low) if low == text else self.known[low]
        if low[-1:] in MARKS and low[:-1].isalpha():
            return self.known[low[:-1]] + self.known[low[-1]]
        words = self.split(low)
        return self._merged(text) if words == [text] else b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        self.known = self.known.trimmed()
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.split(" "))), np.uint32)
