"""Benchmark overlap against a brute-force search over words."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from skypulse.llm import contamination as C
from skypulse.llm import jobs
from skypulse.session import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = {}
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item))
    for doc, text in docs:
        w, hit, met = split(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    met |= ids
        out[doc] = (len(w), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(w))
    return out


def test_matches_brute_force_on_the_tables(spark, sf_tiny):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf_tiny, "documents").collect()]
    items = [(r.item_id, r.text) for r in read_table(spark, sf_tiny, "benchmark").collect()]
    got = {r[0]: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, sf_tiny).collect()}
    assert got == brute(docs, items)
    assert any(v[4] for v in got.values())


# Made-up texts: a short item, repeated and empty rows, an item across a row boundary, a very long text.
ITEMS = [(10, "One two three"), (9, " ".join(f"w{i}" for i in range(20))), (9, " ".join(f"w{i}" for i in range(20))), (11, ""), (12, None), (None, "alpha beta")]
DOCS = [(1, "x one, TWO-three y"), (2, "one two"), (3, "three four"), (4, None), (5, ""), (6, " ".join(f"w{i}" for i in range(3, 40))),
        (7, "filler " * 200_000 + "one two three"), (8, "über one two three w5 é"), (8, "über one two three w5 é"), (None, "alpha beta")]


@pytest.mark.parametrize("size", [1, 1 << 20])
def test_odd_rows_and_a_benchmark_in_parts(spark, size):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = C.find_passages(docs, items, broadcast_bytes=size).select("doc_id", "passages.n_words", C.n_hit(), "passages.items").collect()
    got = {r[0]: (r[1], r[2], r[3]) for r in found}
    assert len(found) == len(DOCS)
    assert got[1] == (5, 3, ["10"]) and got[2][1] == 0 and got[3][1] == 0
    assert got[4] == got[5] == (0, 0, [])
    assert got[6] == (37, 17, ["9"]) and got[7] == (200_003, 3, ["10"]) and got[8] == (6, 3, ["10"])
    assert got[None] == (2, 2, [])


def test_removal(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumnRenamed("doc_id", "passages")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = [r[0] for r in C.remove_contamination(docs, items).collect()]
    assert sorted(kept) == [2, 3, 4, 5, 7]
    cut = {r[0]: r[1] for r in C.remove_contamination(docs, items, spans_only=True).collect()}
    assert cut[1] == "x  y" and cut[8] == "über  w5 é" and cut[4] is None and cut[None] == ""


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert C.find_passages(docs, items).count() == 0
    some = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert C.remove_contamination(some, items).count() == len(DOCS)
