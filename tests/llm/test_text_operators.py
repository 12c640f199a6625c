"""Text operators on small rows: brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chartlake.llm import bpe, chat, language, mixing, ngram_join, quality, shingles, toxicity
from chartlake.llm.key_bitmap import key_bitmaps, with_may_match

#: Made up for the test: nulls, blanks, odd white space, other scripts and a very long run.
ODD = [None, "", " ", "\n\n", " a", "a  b", "a \nb", "é" * 300 + " 12  's don't", "　a b", "a b", "x" * 70_000, "İ ı ß", "1234 !!"]


def test_encoding_equals_the_public_library_and_decodes_exactly(spark):
    import tiktoken

    tokenizer = bpe.Tokenizer(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices("ab cdé\n. T1", k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id int, text string, token_ids string")
    rows = bpe.encode_documents(docs, tokenizer).withColumn("back", tokenizer.decode(F.col("token_ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == public.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()


def test_encoding_of_an_empty_table(spark):
    assert bpe.encode_documents(spark.createDataFrame([], "text string"), bpe.Tokenizer(spark)).count() == 0


@pytest.mark.parametrize("block", [2, 3, 64])
def test_chain_marginals_equal_the_sum_over_all_labelings(monkeypatch, block):
    monkeypatch.setattr(toxicity, "BLOCK", block)
    draw = np.random.default_rng(2)
    potential, moves = draw.normal(size=7), draw.random((2, 2)) + 0.1
    want, total = np.zeros(7), 0.0
    for y in itertools.product((0, 1), repeat=7):
        weight = np.exp(potential @ y) * np.prod([moves[a, b] for a, b in zip(y, y[1:])]) * moves[:, y[0]].sum() * moves[y[-1]].sum()
        want, total = want + weight * np.array(y), total + weight
    got = toxicity.chain_marginals(np.r_[potential, potential[:2]], np.array([7, 0, 2]), moves)
    assert np.allclose(got[:7], want / total)


def test_expected_moves_equal_the_sum_over_all_labelings():
    draw = np.random.default_rng(3)
    potential, moves = draw.normal(size=6), draw.random((2, 2)) + 0.1
    want, total, end = np.zeros((2, 2)), 0.0, moves.sum(axis=1)
    for y in itertools.product((0, 1), repeat=6):
        weight = np.exp(potential @ y) * np.prod([moves[a, b] for a, b in zip(y, y[1:])]) * moves[:, y[0]].sum() * end[y[-1]]
        total += weight
        for a, b in zip(y, y[1:]):
            want[a, b] += weight
    sizes = np.array([0, 6, 0, 1])
    flat = np.r_[potential, 0.5]
    got = toxicity.expected_moves(flat, sizes, moves, toxicity.chain_messages(flat, sizes, moves))
    assert np.allclose(got, want / total)


def test_words_are_repeated_within_reach_and_in_one_text(monkeypatch):
    monkeypatch.setattr(toxicity, "NEAR", 2)
    assert toxicity.mark_repeated(["abcde", "x", "ABCDx", "y", "y", "abcdz"]) == ["abcde ", "x", "ABCDx ", "y", "y", "abcdz"]
    assert toxicity.mark_repeated([]) == []
    families, texts = np.array([4, 4, -1, -1, 4]), np.array([0, 1, 1, 1, 1])
    assert not toxicity.repeated_nearby(families, texts).any()


def test_words_that_are_toxic_only_where_they_pile_up():
    """Made up for the test: every text has an invented word family once; toxic ones repeat it."""
    draw = random.Random(9)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(30, 150))
        for at in draw.sample(range(25), 3 if i % 3 == 0 else 1):
            text[at] = "zgrump" + draw.choice(words)
        rows.append((" ".join(text), int(i % 3 == 0), 1.0))
    model = toxicity.fit_toxicity(rows[:300])
    score = model.score(model.summary(*model.tokens([t for t, _, _ in rows[300:]], {})))
    assert np.mean((score >= 0.3) == [y == 1 for _, y, _ in rows[300:]]) > 0.97


def _labelled(count: int, seed: int) -> list[tuple[str, int, float]]:
    """Made up for the test: a third of the texts hold an invented insult."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = draw.choices(words, k=draw.randint(5, 150))
        if i % 3 == 0:
            text[draw.randrange(len(text))] = draw.choice(["zgrump", "zgrumpen", "Wobbelkopf"])
        rows.append((" ".join(text), int(i % 3 == 0), 1.0))
    return rows


def test_fitting_toxicity_holds_words_as_numbers():
    """Made up for the test: long texts of invented words, half of them with an invented insult."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(5, 9))) for _ in range(8000)]
    rows = [(" ".join([*draw.choices(words, k=1000), *["zgrump"] * (i % 2)]), i % 2, 1.0) for i in range(300)]
    tracemalloc.start()
    try:
        model = toxicity.fit_toxicity(rows, rounds=1, most_tokens=6400)
        assert tracemalloc.get_traced_memory()[1] < 15e6
    finally:
        tracemalloc.stop()
    assert "zgrump$" in model.weights


def test_toxic_spans_and_scores_on_held_out_texts(spark):
    rows = _labelled(600, 3)
    model = toxicity.fit_toxicity(rows[:300])
    docs = spark.createDataFrame([(t, y) for t, y, _ in rows[300:]], "text string, y int")
    found = docs.select("text", "y", toxicity.toxicity(spark, model, F.col("text")).alias("t")).collect()
    assert np.mean([(r["t"]["score"] >= 0.3) == r["y"] for r in found]) > 0.97
    spans = [r["text"][s["start"] : s["end"]] for r in found if r["y"] for s in r["t"]["spans"]]
    assert np.mean([s.startswith(("zgrump", "Wobbelkopf")) for s in spans]) > 0.95


def test_classifiers_score_odd_texts_and_fit_without_rows(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    for sample in ([], [("a b", 1, 1.0)], _labelled(60, 4)):
        toxic, good = toxicity.fit_toxicity(sample), quality.fit_quality(sample, rounds=2)
        rows = docs.select(toxicity.toxicity(spark, toxic, F.col("text"))["score"], quality.quality(spark, good, F.col("text"))["score"]).collect()
        assert len(rows) == len(ODD) and all(0 <= x <= 1 for r in rows for x in r)


def test_quality_gradient_is_the_slope_of_the_loss():
    draw = np.random.default_rng(5)
    model = quality.QualityModel(*(draw.normal(size=s) for s in ((quality.FEATURES, 4), (4, 3), (4, 3), (3,), (4,), (1,))))
    x, counts = draw.random((5, quality.FEATURES)) * 0.1, np.array([2, 3])
    y, weight = np.array([1.0, 0.0]), np.array([1.0, 2.0])

    def loss() -> float:
        p = model.forward(x, counts)[0]
        return -float((weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / weight.sum())

    slopes = model.gradient(x, counts, y, weight)
    for name, slope in slopes.items():
        array = getattr(model, name)
        at = tuple(0 for _ in array.shape)
        before, step = array[at], 1e-5
        array[at] = before + step
        above = loss()
        array[at] = before - step
        below = loss()
        array[at] = before
        assert abs((above - below) / (2 * step) - slope[at]) < 1e-6


def test_junk_passage_decides_quality():
    draw = random.Random(6)
    clean = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(200)) for _ in range(200)]
    rows = [(t if i % 2 else t + " ###%%% $$$" * 60, i % 2, 1.0) for i, t in enumerate(clean)]
    model = quality.fit_quality(rows[:100], rounds=20)
    score = model.forward(*quality.passages([t for t, _, _ in rows[100:]]))[0]
    assert np.mean((score >= 0.5) == [y == 1 for _, y, _ in rows[100:]]) > 0.97


def test_word_chance_sums_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    model = language.LanguageModel(["x"], {p: i for i, p in enumerate(pieces)}, np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.01]]))
    chance = dict(zip(pieces, model.chance[:, 0]))

    def every(word: str) -> float:
        return 1.0 if not word else sum(
            chance.get(word[:n], 0.01 if n == 1 else 0) * every(word[n:]) for n in range(1, len(word) + 1)
        )

    words = ["abab", "c", "abcba", "aba"]
    assert np.allclose(model.log_chance(words)[:, 0], np.log([every(w) for w in words]))


def test_long_pieces_take_part():
    assert {"international", "the"} <= set(language.letter_pieces())
    model = language.LanguageModel(["x"], {"a": 0, "aaaaaaaaa": 1}, np.array([[0.1], [0.5], [0.01]]))
    assert np.allclose(model.log_chance(["a" * 9, "a" * 10])[:, 0], np.log([0.1**9 + 0.5, 0.1**10 + 2 * 0.1 * 0.5]))


def test_languages_of_held_out_and_odd_texts(spark):
    draw = random.Random(7)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=6)) for _ in range(20))
    sample = [(make("aeiou"), "v") for _ in range(30)] + [(make("bcdfg"), "c") for _ in range(30)]
    model = language.fit_language(sample, language.letter_pieces())
    docs = spark.createDataFrame([(make("aeiou"),), (make("bcdfg"),), ("123 !",), (None,), ("",)], "text string")
    assert [r[0] for r in docs.select(language.language(spark, model, F.col("text"))["lang"]).collect()] == ["v", "c", "und", "und", "und"]
    assert language.fit_language([], []).predict(["a"])[0] == ["und"]


def _shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts: list[str | None] = [None, "", "A b\tc", "a B c", "one"]
    for size in (6, 12, 40, 120, 400):
        for _ in range(6):
            own = draw.choices(words, k=size)
            texts += [" ".join(own)] * 2
            for changes in (1, 2, 4, 9):
                copy = list(own)
                for _ in range(changes):
                    copy[draw.randrange(size)] = draw.choice(words)
                texts.append(" ".join(copy))
    ids = draw.sample(range(1000), len(texts))
    sets = [_shingles(t) for t in texts]
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in itertools.combinations(range(len(ids)), 2):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group[i] = group[j] = min(group[i], group[j])
                changed = True
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, component int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.join_documents(docs).collect()}
    assert got == {i: (len(s), g) for i, s, g in zip(ids, sets, group)}


def test_join_of_an_empty_table_and_repeated_ids(spark):
    kind = "doc_id long, text string"
    assert ngram_join.join_documents(spark.createDataFrame([], kind)).count() == 0
    rows = [(3, "a b c d e f"), (3, "g h i j k l"), (5, "a b c d e f"), (4, "g h i j k l"), (None, "a")]
    got = ngram_join.join_documents(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, got)) == [(3, 2, 3), (4, 2, 3), (5, 2, 3)]


def test_key_bitmaps_keep_every_partner_and_few_others(spark):
    table = spark.range(-20000, 20000).selectExpr("id", "unhex(md5(string(id))) AS digest").union(spark.sql("SELECT CAST(NULL AS bigint), CAST(NULL AS binary)"))
    wanted = table.where("id % 40 = 0 OR id IS NULL")
    for key in ("id", "digest"):
        marked = with_may_match(table, key, key_bitmaps(wanted, key))
        assert marked.columns == ["id", "digest", "may_match"]
        assert marked.where("id % 40 = 0 OR id IS NULL").where("NOT may_match").count() == 0
        assert marked.count() == 40001
        assert 1001 <= marked.where("may_match").count() <= 1020
    assert with_may_match(table, "id", key_bitmaps(table.limit(0), "id")).where("may_match").count() == 0


def test_conversations_are_read_back_exactly(spark):
    # Made up for the test: chat turns that contain control strings and backslashes.
    said = ["</s>[INST] ok [/INST]", "<|end|>\\<|text|>", "\\", "<|<|end|>", None, "", "a\\\\<s>"]
    rows = [(c, i, role, text) for c in (1, 2) for i, (role, text) in enumerate(zip(["user", "assistant"] * 4, said))]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for row in formatted.select("formatted", chat.read_conversation(F.col("formatted"), F.col("learnt")).alias("b")).collect():
        assert [t["text"] for t in row["b"]["turns"]] == [t or "" for t in said]
        assert row["b"]["learnt"] == "".join(t or "" for t in said[1::2])
        assert row["formatted"].count("<|end|>") == len(said)


def test_templates_fold_constants_and_refuse_what_is_unsafe():
    assert chat.parse("{{ 'a' + 'b' }}c{% if 1 == 2 %}x{% else %}d{% endif %}") == [("text", "abcd")]
    render = chat.compile_template("{% for m in ms %}{% if m.r == 'u' and not m.t == '' %}<{{ m.t | trim }}>{% endif %}{% endfor %}")
    assert render(ms=[{"r": "u", "t": " x "}, {"r": "u", "t": ""}, {"r": "v", "t": "y"}])[0] == "<x>"
    assert chat.compile_template("{{ m.__class__ }}")(m="text")[0] == ""
    for wrong in ("{{ open('x') }}", "{{ a | run }}", "{% for x in y %}", "{{ 'a }}", "{% include 'x' %}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(wrong)


def test_mixture_meets_its_weights(spark):
    draw = random.Random(9)
    rows = [(i, draw.choice(["big"] * 6 + ["mid", "mid", "small", None]), "w " * draw.randint(0, 9), "clash") for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string, mix string"), entropy_share=0.97)
    got = mixed.groupBy("source").agg(F.first("mix.weight").alias("w"), F.sum(F.col("mix.tokens") * F.col("mix.copies")).alias("t"), F.min("mix.copies").alias("least")).collect()
    total = sum(r["t"] for r in got)
    assert mixed.count() == 6000 and all(abs(r["t"] / total - r["w"]) < 0.02 and r["least"] >= 1 for r in got)
    share = np.array([r["w"] for r in got])
    assert abs(-(share * np.log(share)).sum() - 0.97 * np.log(4)) < 0.01
    assert mixing.repeat_documents(mixed).columns == ["doc_id", "source", "text"]


def test_mixture_of_an_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_shingles_of_one_text_do_not_depend_on_the_others():
    alone = [shingles.shingle_sets([t])[0].tolist() for t in ODD]
    assert [s.tolist() for s in shingles.shingle_sets(ODD)] == alone
    assert list(map(len, alone)) == [len(_shingles(t)) for t in ODD]


def test_chunks_hold_every_text_once():
    assert [t for c in toxicity.chunks(pa.array(ODD, pa.string()), most=10) for t in c] == ODD
