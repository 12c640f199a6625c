"""Prefix trie, target resampling and packing against plain versions of each."""

from __future__ import annotations

import bisect
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.llm import importance, packing, prefix_screen
from chartlake.llm.prefix_trie import NODE, prefix_trie


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        said = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
    children = Counter(path[:-1] for path in members if path)
    found = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in ids if len(conversations[c] or []) == len(path))
        found.add((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], sum(not children[p] for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha(",".join(map(str, ends))),
        ))
    return found


# Made up for the test: conversations that branch, repeat, end inside others or say nothing.
SAID = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello")],
    3: [("user", "hi"), ("assistant", "hello")],
    4: [("user", "hi"), ("assistant", "héllo"), ("user", None), (None, "x")],
    5: [("user", "other")],
    6: [],
    7: None,
    8: [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("", "x")],
    19: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
}

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth string, row string"


def trie_rows(spark, said: dict) -> list[tuple]:
    rows = prefix_trie(spark.createDataFrame([(c, t, "a", "b") for c, t in said.items()], TURNS))
    assert rows.columns == NODE
    return [tuple(r) for r in rows.collect()]


def test_trie_equals_a_plain_one(spark):
    found = trie_rows(spark, SAID)
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(SAID)


def test_trie_of_many_copies_and_a_full_sketch(spark, monkeypatch):
    draw = random.Random(5)
    said = {c: [("user", draw.choice("ab" * 20 + "cdefg"))] * draw.randint(0, 2) + [("user", str(draw.randint(0, 9)))] for c in range(400)}
    said |= {c: [("user", "copy"), ("assistant", "same")] for c in range(400, 700)}
    want = plain_trie(said)
    monkeypatch.setattr("chartlake.llm.prefix_trie.IDS_AT_ONCE", 7)
    assert set(trie_rows(spark, said)) == want
    monkeypatch.setattr(prefix_screen, "counters_for", lambda digests: 8)  # nearly every beginning stays suspect
    assert set(trie_rows(spark, said)) == want


def test_trie_of_one_and_of_none(spark):
    assert set(trie_rows(spark, {5: [("user", "a")]})) == plain_trie({5: [("user", "a")]})
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def words_of(text: str | None) -> list[str]:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def features_of(text: str | None, runs: tuple[int, int]) -> list[str]:
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in range(runs[0], runs[1] + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("runs", [(1, 1), (1, 3), (2, 2)])
def test_resampling_equals_a_plain_version(spark, runs):
    draw = random.Random(runs[1])
    vocabulary = ["Die", "the", "THE", "é1", "日本", "x" * 70, "7", "-"]
    docs = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randint(0, 60))), 1.0) for i in range(80)]
    docs += [(80, None, 1.0), (81, "", 1.0), (82, "...", 1.0), (83, "the " * 3000, 1.0), (5, docs[5][1], 1.0)]
    target = [("the é1 the",), ("日本 the, die",), (None,)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double")
    found = importance.resample(frame, spark.createDataFrame(target, "text string"), runs=runs, buckets=50)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    bucket = lambda f: zlib.crc32(f.encode()) % 50
    s = Counter(bucket(f) for _, text, _ in docs for f in features_of(text, runs))
    t = Counter(bucket(f) for (text,) in target for f in features_of(text, runs))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    want = []
    for i, text, _ in docs:
        gains = [gain[bucket(f)] for f in features_of(text, runs)]
        weight = sum(gains) // len(gains) if gains else 0
        noise = math.floor(-1000 * math.log(-math.log((int(sha(f"2024:{i}")[:8], 16) + 0.5) / 4294967296)))
        want.append((i, len(gains), weight, weight + noise, len(words_of(text)) >= 20))
    able = sorted((w for w in want if w[4]), key=lambda w: (-w[3], w[0]))
    drawn = [(*w[:4], rank) for rank, w in enumerate(able[: len(able) * 10 // 100], 1)]
    rows = [tuple(r) for r in found.collect()]
    assert sorted(r for r in rows if r[4]) == sorted(drawn)
    assert Counter(r[:4] for r in rows) == Counter(w[:4] for w in want)


def test_resampling_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(empty, empty).count() == 0


def test_best_fit_equals_placing_one_piece_at_a_time():
    draw = random.Random(1)
    for size in (1, 2, 7, 64, 100, 4096):
        lengths = [draw.choice([draw.randint(1, size), draw.randint(1, max(1, size // 10)), size]) for _ in range(500)]
        rooms, opened = [], 0
        for length in sorted(lengths, reverse=True):
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                opened, room = opened + 1, size
            else:
                room = rooms.pop(at)
            if room > length:
                bisect.insort(rooms, room - length)
        packed = defaultdict(list)
        plan = packing.best_fit(Counter(lengths), size)
        for length, count in Counter(lengths).items():
            for sequence, offset in zip(*plan.find(packing.np.full(count, length), packing.np.arange(count)), strict=True):
                packed[sequence].append((offset, length))
        assert len(packed) == opened
        for parts in packed.values():
            ends = [offset + length for offset, length in sorted(parts)]
            assert [0, *ends[:-1]] == [offset for offset, _ in sorted(parts)] and ends[-1] <= size


def test_packed_documents_hold_all_tokens(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["Ab, it's  a\ttest", "", None, "Ünïcode Straße ΣΑΣ 日本 é İ", "word " * 300, "a", "a", " lead", "x-1\n2"]
    rows = [(i, text, 5) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    packed = packing.pack_documents(docs, size=64).cache()
    want = {i: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for i, text, _ in rows}
    found = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(found[r["doc_id"]]) and r["length"] == len(r["ids"]) and r["piece"] == r["start"] // 64
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        found[r["doc_id"]] += r["ids"]
    assert found == want
    sequences = {r["sequence_id"]: r["ids"] for r in packing.fill_sequences(packed).collect()}
    assert sum(map(len, sequences.values())) == sum(map(len, want.values())) and max(map(len, sequences.values())) <= 64
    for r in packed.collect():
        assert sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
    assert packing.pack_documents(docs.where(F.lit(False)), with_ids=False).count() == 0
