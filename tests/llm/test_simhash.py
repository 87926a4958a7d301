"""Fingerprints against a plain count of votes, and the search against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skypulse.llm import simhash
from skypulse.llm.words import SPACED, words


def _made_up(n: int, seed: int = 3) -> list[str | None]:
    """Random texts made up for the test, with odd ones among them."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 400))) for _ in range(n)]
    return [None, "", " \t\n", "One", "one", "ONE  two", *texts, texts[0], texts[0] + " more"]


def test_votes_equal_a_plain_count():
    texts = _made_up(20)
    got = simhash.fingerprints(pa.array(texts, pa.string())).to_pylist()
    for text, print_ in zip(texts, got):
        total = np.zeros(simhash.BITS, int)
        for run in simhash.RUNS:
            for term in simhash.terms(words(pa.array([text], pa.string()), SPACED), run)[0]:
                wide = b"".join(simhash.mix(np.array([term + np.uint64(k)])).tobytes() for k in range(simhash.BITS // 64))
                total += np.where(np.unpackbits(np.frombuffer(wide, np.uint8)), 1, -1)
        assert print_ == np.packbits(total > 0).tobytes()
    assert got[0] == got[1] == got[2] == bytes(32)
    assert got[3] == got[4] != got[5]


def test_terms_are_runs_of_words_and_short_texts_one_run():
    found = words(pa.array(["a b c d e f", "a b", "", "b c d e f"]), SPACED)
    pairs, rows = simhash.terms(found, 2)
    assert np.bincount(rows, minlength=4).tolist() == [5, 1, 0, 4]
    assert pairs[0] == pairs[5] and set(pairs[6:]) == set(pairs[1:5])
    fives, rows = simhash.terms(found, 5)
    assert np.bincount(rows, minlength=4).tolist() == [2, 1, 0, 1] and fives[1] == fives[3]


def test_search_finds_all_within_the_radius(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2, (12, simhash.BITS))
    prints = []
    for k in range(400):  # copies of twelve fingerprints with up to 30 bits changed
        row = base[k % 12].copy()
        row[rng.choice(simhash.BITS, rng.integers(0, 31), replace=False)] ^= 1
        prints.append(np.packbits(row).tobytes())
    prints += [prints[0], prints[0], None]
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(prints)], "doc_id bigint, fingerprint binary").repartition(5)
    found = simhash.count_near(rows, F.col("doc_id") % 3 == 0, part=40)
    bits = np.array([np.unpackbits(np.frombuffer(p, np.uint8)) for p in prints if p])
    far = (bits[:, None] != bits[None]).sum(2)
    want = {k: int((far[k] <= simhash.RADIUS).sum()) - 1 for k in range(len(bits)) if k % 3 == 0}
    assert {r.doc_id: r.n_near for r in found.collect()} == want
    assert 0 < sum(want.values())
    assert simhash.count_near(rows.limit(0), F.lit(True)).count() == 0


def test_alike_texts_agree_on_more_bits(spark):
    texts = [t for t in _made_up(40) if t and len(t) > 200]
    rows = [(t, t[: len(t) // 2] + u[: len(t) // 2], u) for t, u in zip(texts, texts[1:-2])]
    told = spark.createDataFrame(rows, "a string, half string, other string").select(
        *[simhash.likeness(simhash.fingerprint(F.col("a")), simhash.fingerprint(F.col(c))).alias(c) for c in ("a", "half", "other")]).collect()
    assert all(r.a == 1 and r.half > r.other for r in told)
