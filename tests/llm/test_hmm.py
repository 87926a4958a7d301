"""The language model: counts by brute force, exact likelihoods by enumeration, and learning."""

from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypulse.llm import hmm, jobs
from skypulse.session import read_table


def tokens(text):
    return (text or "").encode().lower().split() + ["end"]


def test_base_scores_match_brute_force_and_the_model_beats_them(spark, sf_tiny):
    docs = {r.doc_id: r.text for r in read_table(spark, sf_tiny, "documents").collect()}
    held = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in docs}
    counts = Counter(t for d, text in docs.items() if not held[d] for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in jobs.text_likelihoods(spark, sf_tiny).collect()}
    assert got.keys() == docs.keys()
    for d, text in docs.items():
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(text))
        r = got[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[d], len(tokens(text)), sum(t in counts for t in tokens(text)), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for d, r in got.items() if held[d]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_rare_words_take_their_counts_from_the_table(spark, monkeypatch):
    """A vocabulary of few frequent words gives the same counts as one that holds all."""
    rows = [(i, "the cat sat on the mat " * (i % 3 + 1) + f"rare{i % 7} only{i}") for i in range(60)]
    docs = spark.createDataFrame(rows, "id long, text string")
    full = {r.id: r for r in hmm.score_texts(docs, F.col("id") < 40, iterations=1).collect()}
    build = hmm.build_vocabulary
    monkeypatch.setattr(hmm, "build_vocabulary", lambda counts: build(counts, head_words=4))
    for r in hmm.score_texts(docs, F.col("id") < 40, iterations=1).collect():
        assert r.n_known == full[r.id].n_known
        assert r.base_score == pytest.approx(full[r.id].base_score) and r.score < 0


def small_model(states=3, symbols=5):
    rng = np.random.default_rng(0)
    rows = lambda *shape: (x := rng.random(shape)) / x.sum(-1, keepdims=True)
    return hmm.Model(rows(2, states), rows(states, states), rows(states, symbols).T.copy())


def test_forward_equals_the_sum_over_all_paths():
    model = small_model()
    texts = [np.array(t, np.uint16) for t in ([0], [1, 4, 2], [3, 3, 0, 1, 2], [2, 2])]
    for text, got in zip(texts, hmm.forward(model, texts)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.starts[0][path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            total += p
        assert got == pytest.approx(math.log10(total))
    assert sum(10 ** x for x in hmm.forward(model, [np.array(t, np.uint16) for t in itertools.product(range(5), repeat=3)])) == pytest.approx(1)


def test_expected_counts_cover_every_token():
    model = small_model()
    symbols, sizes = np.array([[0, 1, 2], [3, 4, 0], [1, 0, 0]], np.uint16), np.array([3, 2, 1])
    starts, moves, emitted, total = hmm.expected_counts(model, symbols, sizes, np.array([0, 1, 0]))
    assert starts.sum() == pytest.approx(3) and moves.sum() == pytest.approx(3) and emitted.sum() == pytest.approx(6)
    assert starts.sum(1) == pytest.approx([2, 1])
    assert emitted.sum(1) == pytest.approx([1, 2, 1, 1, 1])


def test_likelihood_rises_with_each_iteration(spark, sf_tiny):
    docs = read_table(spark, sf_tiny, "documents")
    vocabulary = hmm.build_vocabulary(hmm.count_words(docs))
    encode = hmm._encoder(spark.sparkContext.broadcast(vocabulary))
    encoded = docs.select(encode(F.col("text").cast("binary")).alias("t")).select("t.symbols")
    model, seen = hmm.first_model(vocabulary), []
    for _ in range(4):
        model, likelihood = hmm.improve(encoded, model, vocabulary)
        seen.append(likelihood)
    assert seen == sorted(seen) and seen[0] < seen[-1]


def test_odd_rows(spark):
    """Made-up rows: null and empty texts, repeats, clashing columns and one very long text."""
    rows = [(1, None, "a", 5.0), (1, "", "b", None), (2, "A b", None, 1.0), (2, "A b", None, 1.0), (None, "x" * 600_000 + " b", "c", 1.0), (3, "b " * 50_000, "d", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, score double")
    got = hmm.score_texts(docs, F.col("doc_id") == 2, iterations=1).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 3, 3, 50_001]
    assert sorted(r.n_known for r in got) == [1, 1, 2, 3, 3, 50_001]
    assert all(r.score < 0 and r.train_tokens == 6 for r in got)
    none = hmm.score_texts(docs, F.lit(None).cast("boolean"), iterations=1).collect()
    assert len(none) == 6 and all(r.n_known == 0 and r.train_tokens == 0 for r in none)
    assert hmm.score_texts(docs.limit(0), F.lit(True), iterations=1).count() == 0
