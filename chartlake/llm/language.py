"""Language of a text by unigram word pieces, summed over all ways to cut its words.

The pieces are those of a fixed public vocabulary. Each language gives every piece a
probability; a word's probability is the sum over all its segmentations of the product of their
pieces, which the forward algorithm finds in one pass. Expectation maximisation learns the piece
probabilities from words of known language, again over all segmentations.

Texts that are null or have no letter are `und`, with score 0. Ties go to the language whose
name comes first.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.bpe import read_ranks
from chartlake.llm.toxicity import chunks

UNKNOWN = "und"

#: Letters of a word that are cut together; longer words are cut here first.
WORD = 32

#: Words that a worker remembers; beyond it the memory is emptied.
MEMORY_WORDS = 400_000


def letter_pieces(path: str | None = None) -> list[str]:
    """The vocabulary's tokens that are lower-case letters only, by default of the file in TOKENIZER_DIR."""
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    found = {token.decode("utf-8", "ignore").strip().lower() for token in ranks}
    return sorted(p for p in found if p.isalpha())


def words_of(token: str) -> list[str]:
    """The runs of letters in a stretch of text, in lower case, none longer than WORD."""
    token = token.lower()
    if token.isalpha() and len(token) <= WORD:
        return [token]
    runs = "".join(c if c.isalpha() else " " for c in token).split()
    return [run[i : i + WORD] for run in runs for i in range(0, len(run), WORD)]


def _letters(words: list[str], width: int) -> np.ndarray:
    """The code points of the words, a row each, filled up with zeros."""
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(-1, width)


def _hashes(letters: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of n letters in each row."""
    count = letters.shape[1] - n + 1
    out = np.zeros((len(letters), count), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + letters[:, k : k + count]
    return out


@dataclass
class LanguageModel:
    """names: the languages. pieces: to rows of `chance`, whose last row is an unknown letter."""

    names: list[str]
    pieces: dict[str, int]
    chance: np.ndarray
    memory: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        """Sorted hashes of the pieces of each length, with their rows."""
        self.tables = []
        for n in range(1, max(map(len, self.pieces), default=1) + 1):
            own = [p for p in self.pieces if len(p) == n]
            keys = _hashes(_letters(own, n), n)[:, 0] if own else np.empty(0, np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], np.array([self.pieces[p] for p in own], dtype=np.int32)[order]))

    def cuts(self, words: list[str]) -> np.ndarray:
        """[end, length - 1, word]: the row of the piece that ends there, -1 without one."""
        longest = max(map(len, words))
        letters = _letters(words, longest)
        most = min(len(self.tables), longest)
        rows = np.full((longest + 1, most, len(words)), -1, dtype=np.int32)
        for n in range(1, most + 1):
            keys, places = self.tables[n - 1]
            wanted = _hashes(letters, n)
            found = np.full(wanted.shape, -1, dtype=np.int32)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                found = np.where(keys[at] == wanted, places[at], -1)
            if n == 1:  # a letter that is no piece; behind a word's end there is none
                found = np.where((found < 0) & (letters > 0), len(self.chance) - 1, found)
            rows[n:, n - 1] = found.T
        return rows

    def forward(self, cuts: np.ndarray) -> np.ndarray:
        """[end, word, language]: chance of all segmentations of each word up to each end."""
        chance = np.vstack([self.chance, np.zeros(len(self.names))])  # row -1: no piece
        ahead = np.zeros((cuts.shape[0], cuts.shape[2], len(self.names)))
        ahead[0] = 1
        for end in range(1, len(ahead)):
            for n in range(1, min(cuts.shape[1], end) + 1):
                ahead[end] += ahead[end - n] * chance[cuts[end, n - 1]]
        return ahead

    def log_chance(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.names)))
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for i in range(0, len(order), 4096):
            some = order[i : i + 4096]
            own = [words[j] for j in some]
            ahead = self.forward(self.cuts(own))
            out[some] = np.log(ahead[[len(w) for w in own], np.arange(len(own))] + 1e-300)
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in words seen so often in each language."""
        uses = np.zeros((len(self.chance) + 1, len(self.names)))
        chance = np.vstack([self.chance, np.zeros(len(self.names))])
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        for i in range(0, len(order), 4096):
            some = order[i : i + 4096]
            cuts = self.cuts([words[j] for j in some])
            size = np.array([len(words[j]) for j in some])
            ahead = self.forward(cuts)
            behind = np.zeros_like(ahead)
            each = np.arange(len(some))
            behind[size, each] = counts[some] / (ahead[size, each] + 1e-300)
            for end in range(len(ahead) - 1, 0, -1):
                for n in range(1, min(cuts.shape[1], end) + 1):
                    rows = cuts[end, n - 1]
                    through = chance[rows] * behind[end]
                    for k in range(len(self.names)):
                        uses[:, k] += np.bincount(
                            np.where(rows < 0, len(chance) - 1, rows), ahead[end - n, :, k] * through[:, k], len(chance)
                        )
                    behind[end - n] += through
        return uses[:-1]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability among the known ones."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cut = [text.split() if text else [] for text in texts]
        if len(self.memory) > MEMORY_WORDS:
            self.memory.clear()
        if not self.memory:
            self.known, self.lettered = np.zeros((0, len(self.names))), np.zeros(0)
        new = list(set().union(*cut).difference(self.memory))
        parts = [words_of(token) for token in new]
        single = list({w for p in parts for w in p})
        if new:
            owner = np.repeat(np.arange(len(new)), [len(p) for p in parts])
            place = {w: i for i, w in enumerate(single)}
            log = self.log_chance(single) if single else np.zeros((0, len(self.names)))
            of = np.array([place[w] for p in parts for w in p], dtype=int)
            total = np.stack([np.bincount(owner, log[of, k], len(new)) for k in range(len(self.names))], axis=1)
            self.memory.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.known = np.vstack([self.known, total])
            self.lettered = np.concatenate([self.lettered, [len(p) for p in parts]])
        row = np.fromiter((self.memory[w] for words in cut for w in words), dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), [len(words) for words in cut])
        score = np.stack([np.bincount(text, self.known[row, k], len(texts)) for k in range(len(self.names))], axis=1)
        score = np.exp(score - score.max(axis=1, keepdims=True))
        best = score.argmax(axis=1)
        some = np.bincount(text, self.lettered[row], len(texts)) > 0
        chance = np.where(some, score.max(axis=1) / score.sum(axis=1), 0.0)
        return [self.names[b] if s else UNKNOWN for b, s in zip(best, some, strict=True)], chance


def fit_language(sample: list[tuple[str, str]], pieces: list[str], rounds: int = 4, smooth: float = 1e-6) -> LanguageModel:
    """Learns the piece probabilities of each language from (text, language) rows."""
    names = sorted({name for _, name in sample})
    seen: dict[str, Counter] = {name: Counter() for name in names}
    for text, name in sample:
        seen[name].update(text.split())
    counts: dict[str, np.ndarray] = {}
    for k, name in enumerate(names):
        for token, n in seen[name].items():
            for word in words_of(token):
                counts.setdefault(word, np.zeros(len(names)))[k] += n
    places = {p: i for i, p in enumerate(pieces)}
    model = LanguageModel(names, places, np.full((len(pieces) + 1, len(names)), 1 / (len(pieces) + 1)))
    if counts:
        words = list(counts)
        table = np.array([counts[w] for w in words])
        for _ in range(rounds):
            uses = model.expected(words, table)
            model.chance = (uses + 1e-9) / (uses.sum(axis=0) + 1e-9 * len(uses)) + smooth
    return model


def sample_languages(docs: DataFrame, wanted: Column, per_language: int, text: str = "text", lang: str = "lang") -> list[tuple[str, str]]:
    """(text, language) of about `per_language` documents of each language, chosen by a hash of the text."""
    known = docs.where(wanted & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")
    )
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text", F.lit(23)), F.lit(1_000_000)) / 1e6
    return [(r["text"], r["lang"]) for r in known.where(draw < share[F.col("lang")]).collect()]


def language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """struct<lang: string, score: double> of a text column."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            names, scores = [], [np.empty(0)]
            for texts in chunks(column):
                found, chance = shared.value.predict(texts)
                names += found
                scores.append(chance)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(scores), pa.float64())], names=["lang", "score"]
            )

    return F.arrow_udf(run, "struct<lang:string,score:double>").asNondeterministic()(text)
