"""Toxic spans and document scores from a linear-chain conditional random field.

Documents come labelled as a whole, so fitting has two steps. First the fewest cues (words or
word beginnings) that explain the toxic documents are chosen, and the tokens they match become
the labelled tokens. Then a chain over the states clean and toxic is fitted to these tokens by
its likelihood, with weights for the word, its beginnings, whether such a word stands near it
again, and the moves between states. Words that clean texts use now and then can so be toxic where
they pile up.

A document's tokens get their marginal probability from the forward and backward passes; the
highest one and the expected number of toxic tokens give the document's score, and runs of
tokens above one half are the offending spans. Null and empty texts, and texts without a word,
have no tokens: their score is that of a document in which nothing toxic was found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Tokens of a chain that are worked through in step; longer texts are joined from such blocks.
BLOCK = 64

#: Words with the same first four letters count as repeated if at most this many words apart.
NEAR = 64

#: Potentials of words that a worker remembers; beyond it the memory is emptied.
MEMORY_WORDS = 400_000

#: Characters of text scored at a time.
CHUNK_CHARS = 2_000_000

_words = re.compile(r"\w+").findall


def features(word: str) -> list[str]:
    """What the chain knows of a word: itself and its beginnings, in lower case.

    A blank after the word says that it is repeated nearby, and becomes a feature with its first four letters.
    """
    repeated = word[-1] == " "
    word = word.lower().rstrip(" ")
    return [word + "$", *(word[:n] for n in (3, 4, 5) if len(word) >= n), *([word[:4] + " "] if repeated else [])]


def repeated_nearby(families: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which tokens have one of the same family in the same text at most `NEAR` tokens away; family -1 has none."""
    at = np.nonzero(families >= 0)[0]
    at = at[np.argsort(families[at], kind="stable")]
    near = (np.diff(families[at]) == 0) & (np.diff(texts[at]) == 0) & (np.diff(at) <= NEAR)
    found = np.zeros(len(families), dtype=bool)
    found[at[1:][near]] = found[at[:-1][near]] = True
    return found


def mark_repeated(words: list[str]) -> list[str]:
    """The words of a text, those repeated nearby with a blank at their end."""
    numbers: dict[str, int] = {}
    families = np.array([numbers.setdefault(w[:4].lower(), len(numbers)) if len(w) > 3 else -1 for w in words], dtype=np.int64)
    again = repeated_nearby(families, np.zeros(len(words), dtype=np.int64))
    return [w + " " if r else w for w, r in zip(words, again, strict=True)]


class Vocabulary:
    """The words of many texts by number, and the features of each word by number.

    Texts are so held as arrays of numbers, which take a tenth of the room of their words.
    """

    def __init__(self, texts: Iterable[str]):
        words: dict[str, int] = {}
        self.texts = [np.array([words.setdefault(w, len(words)) for w in mark_repeated(_words(text))], dtype=np.int32) for text in texts]
        names: dict[str, int] = {}
        self._size = np.fromiter((len(features(w)) for w in words), np.int64, len(words))
        self._own = np.fromiter((names.setdefault(f, len(names)) for w in words for f in features(w)), np.int32, self._size.sum())
        self._end = np.cumsum(self._size)
        self.names = list(names)

    def features_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The features of the words one after another, and for each the place of its word."""
        size = self._size[words]
        at = np.repeat(self._end[words] - np.cumsum(size), size) + np.arange(size.sum())
        return self._own[at], np.repeat(np.arange(len(words)), size)

    def with_any(self, chosen: set[str]) -> np.ndarray:
        """Which words have at least one of the chosen features."""
        wanted = np.fromiter((name in chosen for name in self.names), bool, len(self.names))
        return np.logical_or.reduceat(wanted[self._own], self._end - self._size)


def choose_cues(words: Vocabulary, labels: list[int], weights: list[float], least: int = 3, purity: float = 0.9) -> set[str]:
    """The fewest features that between them occur in nearly every toxic text and hardly in others.

    Greedy: take the feature that explains most toxic texts not yet explained, as long as it
    explains `least` of them. So words that merely stand in many copies of one toxic text lose
    to the cue that other toxic texts share.
    """
    toxic, clean, found = np.zeros(len(words.names)), np.zeros(len(words.names)), []
    for text, label, weight in zip(words.texts, labels, weights, strict=True):
        own = np.unique(words.features_of(np.unique(text))[0])
        (toxic if label else clean)[own] += weight
        if label:
            found.append(own)
    pure = toxic >= purity * (toxic + clean)
    found = [own[pure[own]] for own in found]
    # The pure features of the toxic texts not yet explained, and the text of each.
    feature, text = np.concatenate(found), np.repeat(np.arange(len(found)), [len(own) for own in found])
    cues: set[str] = set()
    while len(feature):
        explains = np.bincount(feature)
        if explains.max() < least:
            break
        best = np.nonzero(explains == explains.max())[0]
        cue = max(best, key=lambda f: (-clean[f], len(words.names[f]), words.names[f]))
        cues.add(words.names[cue])
        still = ~np.isin(text, text[feature == cue])
        feature, text = feature[still], text[still]
    return cues


def chain_marginals(potential: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state at every token of many chains laid end to end."""
    ahead, behind = chain_messages(potential, sizes, moves)
    odds = np.exp(np.clip(potential, -30, 30)) * ahead / (1 - ahead) * behind / (1 - behind)
    return odds / (1 + odds)


def expected_moves(potential: np.ndarray, sizes: np.ndarray, moves: np.ndarray, messages: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often the chains are expected to go from each state to each, as a 2 x 2 array."""
    ahead, behind = messages
    last = np.zeros(len(potential), dtype=bool)
    last[(np.cumsum(sizes) - 1)[sizes > 0]] = True
    here = np.nonzero(~last)[0]
    own = np.exp(np.clip(potential, -30, 30))
    left = np.stack([1 - ahead[here], ahead[here] * own[here]])
    right = np.stack([1 - behind[here + 1], behind[here + 1] * own[here + 1]])
    pairs = left[:, None] * moves[:, :, None] * right[None]
    return (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def chain_messages(potential: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of the toxic state in what reaches every token from its left and from its right.

    potential: log odds of each token by itself. moves: 2 x 2 factors from state to state. Each
    chain is cut into blocks. Matrix products over a block, all blocks in step, tell how a block
    carries a message; messages then pass from block to block, and at last within the blocks.
    """
    if not len(potential):
        return np.empty(0), np.empty(0)
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    start = np.cumsum(sizes) - sizes
    inside = np.arange(len(potential)) - np.repeat(start, sizes)
    row, column = np.repeat(first, sizes) + inside // BLOCK, inside % BLOCK
    toxic = np.ones((int(blocks.sum()), BLOCK))
    used = np.zeros(toxic.shape, dtype=bool)
    toxic[row, column] = np.exp(np.clip(potential, -30, 30))
    used[row, column] = True

    def messages(toxic: np.ndarray, used: np.ndarray, first: np.ndarray, step: int, moves: np.ndarray) -> np.ndarray:
        """Share of the toxic state in the message that reaches each token, before its own potential."""
        a, b, c, d = (np.full(len(toxic), float(x)) for x in (1, 0, 0, 1))
        for t in range(BLOCK):
            e, u = toxic[:, t], used[:, t]
            if not u.any():
                continue
            p, q = a * moves[0, 0] + b * moves[1, 0], (a * moves[0, 1] + b * moves[1, 1]) * e
            r, s = c * moves[0, 0] + d * moves[1, 0], (c * moves[0, 1] + d * moves[1, 1]) * e
            size = p + q + r + s
            a, b, c, d = (np.where(u, x / size, y) for x, y in ((p, a), (q, b), (r, c), (s, d)))
        enter = np.full(len(toxic), 0.5)
        count, at = blocks.copy(), first.copy()
        alive = np.nonzero(count > 1)[0]
        while len(alive):
            k = at[alive]
            v = enter[k]
            x, y = (1 - v) * a[k] + v * c[k], (1 - v) * b[k] + v * d[k]
            at[alive] += step
            enter[at[alive]] = y / (x + y)
            count[alive] -= 1
            alive = alive[count[alive] > 1]
        out, v = np.empty(toxic.shape), enter
        for t in range(BLOCK):
            x, y = (1 - v) * moves[0, 0] + v * moves[1, 0], (1 - v) * moves[0, 1] + v * moves[1, 1]
            out[:, t] = y / (x + y)
            y = y * toxic[:, t]
            v = np.where(used[:, t], y / (x + y), v)
        return out

    ahead = messages(toxic, used, first, 1, moves)
    # Backwards the same chain runs from right to left; a token's own potential is left out here too.
    behind = messages(toxic[:, ::-1], used[:, ::-1], first + blocks - 1, -1, moves.T)[:, ::-1]
    return ahead[row, column], behind[row, column]


@dataclass
class ToxicityModel:
    """Weights of the chain and of the document score; small enough to travel with each task."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray
    document: tuple[float, float, float]

    def potential(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    @cached_property
    def families(self) -> dict[str, int]:
        """Numbers of the beginnings that weigh differently where they are repeated."""
        return {f[:-1]: i for i, f in enumerate(f for f in self.weights if f[-1] == " ")}

    def tokens(self, texts: list[str | None], memory: dict[str, tuple[float, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The marginals of all tokens of the texts, and the number of tokens of each text.

        `memory` keeps the potential and the family of words, for later calls.
        """
        found = [_words(text) if text else [] for text in texts]
        for word in set().union(*found).difference(memory):
            memory[word] = self.potential(word), self.families.get(word[:4].lower(), -1) if len(word) > 3 else -1
        known = np.array([memory[w] for words in found for w in words], dtype=float).reshape(-1, 2)
        potential, families = known[:, 0].copy(), known[:, 1].astype(np.int64)
        sizes = np.array([len(words) for words in found], dtype=np.int64)
        again = repeated_nearby(families, np.repeat(np.arange(len(sizes)), sizes))
        extra = np.array([self.weights[f + " "] for f in self.families] or [0.0])
        potential[again] += extra[families[again]]
        return chain_marginals(potential, sizes, self.moves), sizes

    def summary(self, marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Per text the log odds of its most toxic token and the log of the expected number of toxic ones."""
        ends = np.cumsum(sizes)
        full = sizes > 0
        out = np.tile([-9.0, -9.0], (len(sizes), 1))
        if full.any():
            starts = (ends - sizes)[full]
            top = np.clip(np.maximum.reduceat(marginals, starts), 1e-4, 1 - 1e-4)
            firm = np.add.reduceat(np.where(marginals > 0.5, marginals, 0), starts)
            out[full] = np.column_stack([np.log(top / (1 - top)), np.log(firm + np.exp(-9.0))])
        return out

    def score(self, summary: np.ndarray) -> np.ndarray:
        bias, top, count = self.document
        return 1 / (1 + np.exp(-(bias + summary @ np.array([top, count]))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the first column is the constant."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(sample: list[tuple[str, int, float]], rounds: int = 40, most_tokens: int = 250_000) -> ToxicityModel:
    """Fits the chain and the document score to (text, 0 or 1, weight) rows.

    Without rows of both classes every text scores the share of toxic rows (0 without rows).
    `most_tokens` bounds the tokens that the chain is fitted on: all stretches with a toxic token
    or one like it come first, then the others in the order of the sample.
    """
    labels = {label for _, label, _ in sample}
    if labels != {0, 1}:
        sure = 9.0 if labels == {1} else -9.0
        return ToxicityModel({}, -9.0, np.ones((2, 2)), (sure, 0.0, 0.0))
    words = Vocabulary(text for text, _, _ in sample)
    cues = choose_cues(words, [label for _, label, _ in sample], [weight for _, _, weight in sample])
    hits = words.with_any(cues)
    # Tokens that resemble the labelled ones but aren't repeated show the chain what repetition means.
    telling = words.with_any({cue.rstrip(" ") for cue in cues})

    stretches = [(text[i : i + BLOCK], label) for text, (_, label, _) in zip(words.texts, sample, strict=True) for i in range(0, len(text), BLOCK)]
    stretches.sort(key=lambda s: not telling[s[0]].any())  # stable
    stretches = stretches[: max(1, most_tokens // BLOCK)]
    flat = np.concatenate([text for text, _ in stretches])
    sizes = np.array([len(text) for text, _ in stretches])
    y = (hits[flat] & np.repeat([label == 1 for _, label in stretches], sizes)).astype(float)
    feature, token = words.features_of(flat)
    common = np.bincount(feature, minlength=len(words.names)) >= 2
    names = [name for name, often in zip(words.names, common, strict=True) if often]
    token, feature = token[common[feature]], (np.cumsum(common) - 1)[feature[common[feature]]]
    del words, stretches, hits, telling

    # All weights follow the gradient of the likelihood; the moves start from those of the labelled chains.
    pairs = np.ones((2, 2))
    follows = np.ones(len(flat), dtype=bool)
    follows[np.cumsum(sizes) - sizes] = False
    np.add.at(pairs, (y[:-1][follows[1:]].astype(int), y[1:][follows[1:]].astype(int)), 1)
    moves = pairs / pairs.sum(axis=1, keepdims=True)
    moves = moves / moves.sum(axis=0, keepdims=True)
    seen, past_moves = pairs - 1, np.full((2, 2), 1e-3)
    weights, bias = np.zeros(len(names)), -2.0
    past = np.full(len(names), 1e-3)
    past_bias = 1e-3
    for _ in range(rounds):
        potential = bias + np.bincount(token, weights[feature], len(flat))
        messages = chain_messages(potential, sizes, moves)
        odds = np.exp(np.clip(potential, -30, 30)) * messages[0] / (1 - messages[0]) * messages[1] / (1 - messages[1])
        wrong = odds / (1 + odds) - y
        slope = expected_moves(potential, sizes, moves, messages) - seen + 0.02 * np.log(moves)
        past_moves += slope**2
        moves = moves * np.exp(-0.2 * slope / np.sqrt(past_moves))
        slope = np.bincount(feature, wrong[token], len(names)) + 0.02 * weights
        past += slope**2
        weights -= 1.0 * slope / np.sqrt(past)
        past_bias += wrong.sum() ** 2
        bias -= 0.5 * wrong.sum() / np.sqrt(past_bias)
    model = ToxicityModel(
        {f: float(w) for f, w in zip(names, weights, strict=True) if abs(w) > 0.05}, float(bias), moves, (0, 0, 0)
    )
    memory: dict[str, tuple[float, int]] = {}
    found = np.concatenate(
        [model.summary(*model.tokens([text for text, _, _ in sample[i : i + 16]], memory)) for i in range(0, len(sample), 16)]
    )
    w = _logistic(
        np.column_stack([np.ones(len(found)), found]),
        np.array([label for _, label, _ in sample], dtype=float), np.array([weight for _, _, weight in sample]),
    )
    model.document = tuple(map(float, w))
    return model


def find_spans(text: str, marginals: np.ndarray) -> list[dict]:
    """Runs of tokens that are rather toxic than not, as character offsets into the text."""
    spans: list[dict] = []
    last = -2
    for i, (match, p) in enumerate(zip(re.finditer(r"\w+", text), marginals, strict=True)):
        if p > 0.5:
            if i == last + 1:
                spans[-1] |= {"end": match.end(), "probability": max(spans[-1]["probability"], float(p))}
            else:
                spans.append({"start": match.start(), "end": match.end(), "probability": float(p)})
            last = i
    return spans


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """struct<score: double, spans: array<struct<start, end, probability>>> of a text column."""
    shared = spark.sparkContext.broadcast(model)
    kind = "struct<score:double,spans:array<struct<start:int,end:int,probability:double>>>"
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, memory = shared.value, {}
        for column in batches:
            scores, spans = [np.empty(0)], []
            for texts in chunks(column):
                if len(memory) > MEMORY_WORDS:
                    memory.clear()
                marginals, sizes = model.tokens(texts, memory)
                summary = model.summary(marginals, sizes)
                scores.append(model.score(summary))
                ends = np.cumsum(sizes)
                spans += [
                    find_spans(t, marginals[b - n : b]) if top > 0 else []
                    for t, n, b, top in zip(texts, sizes, ends, summary[:, 0], strict=True)
                ]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores), pa.float64()), pa.array(spans, spans_type)], names=["score", "spans"]
            )

    return F.arrow_udf(run, kind).asNondeterministic()(text)


def chunks(column: pa.Array, most: int = CHUNK_CHARS) -> Iterator[list[str | None]]:
    """The texts of an Arrow array in lists of bounded length; a longer text stands alone."""
    held, size = [], 0
    for value in column:
        text = value.as_py()
        if held and size + len(text or "") > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held
