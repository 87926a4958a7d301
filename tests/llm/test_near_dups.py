"""Groups of near duplicates against exact links between all pairs."""

from __future__ import annotations

import itertools
import random

from skypulse.llm import jobs, near_dups
from skypulse.session import read_table


def shingles(text, size):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute(docs, size=2, percent=80):
    sets = {i: shingles(t, size) for i, t in docs}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
            a, b = root(a), root(b)
            group[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_groups_of_the_tables(spark, sf_small):
    want = brute([(r.doc_id, r.text) for r in read_table(spark, sf_small, "documents").collect()])
    rows = jobs.near_duplicate_groups(spark, sf_small).collect()
    assert len(rows) == len(want)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_copies_that_meet_only_in_their_source(spark):
    """Made-up copies, each changed in other places, are linked with their source but hardly with each other."""
    rng = random.Random(3)
    source = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    docs = [(0, " ".join(source))]
    for i in range(1, 80):
        words = source[:]
        for at in rng.sample(range(300), 15):
            words[at] = f"x{i}-{at}"
        docs.append((i, " ".join(words)))
    docs += [(100 + i, " ".join(f"y{rng.randrange(10**6)}" for _ in range(50))) for i in range(50)]
    got = near_dups.group_near_dups(spark.createDataFrame(docs, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(docs)


def test_walks_look_past_the_own_group(spark):
    """Made-up signatures in one sorted run, of which the middle ones are a group."""
    names = [bytes([k]) * 16 for k in range(7)]
    groups = [names[k] for k in (0, 1, 1, 1, 1, 5, 6)]
    rows = []
    for k, (name, group) in enumerate(zip(names, groups)):
        signature = bytearray([100] * near_dups.PLACES)
        signature[:k] = [101] * k
        rows.append((name, signature, group))
    sets = spark.createDataFrame(rows, "set_id binary, signature binary, component binary").repartition(3)
    found = near_dups.forest_candidates(sets, 0.8, runs=2).collect()
    pairs = {(r.a[0], r.b[0]) for r in found}
    assert all(r.a_group != r.b_group and r.agree == near_dups.PLACES - (r.b[0] - r.a[0]) for r in found)
    assert {(0, k) for k in range(1, 6)} <= pairs and {(4, 5), (4, 6), (5, 6), (0, 5)} <= pairs


def test_odd_rows(spark):
    rows = [(5, "a b c", 1), (3, "A  b\tC", 2), (3, "A  b\tC", 2), (7, None, 3), (8, "", 4), (9, "   ", 5), (None, "a b c", 6), (4, "lone", 7), (2, "Lone", 8), (6, "w " * 400_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id long")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in near_dups.group_near_dups(docs).collect()), key=str)
    assert got == sorted([(5, 1, 3), (3, 1, 3), (3, 1, 3), (7, 0, 7), (8, 0, 8), (9, 0, 9), (None, 1, 3), (4, 1, 2), (2, 1, 2), (6, 1, 6)], key=str)
    assert near_dups.group_near_dups(docs.limit(0)).count() == 0
