"""Packing, archives and vector search: exact round trips and brute force."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import zipfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skypulse.llm import archives, jobs, neighbours, packing
from skypulse.session import read_table


def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


def check_packing(rows, ids_of):
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append(r)
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= packing.WINDOW
    padding = sum(packing.WINDOW - n for p in sequences.values() if (n := sum(x for _, x in p)) & (n - 1))
    for doc, pieces in docs.items():
        at, ids = 0, ids_of[doc]
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    assert docs.keys() == ids_of.keys()
    return padding


def test_every_token_lies_in_one_piece(spark, sf_small):
    tok = tokenizer()
    docs = {r.doc_id: tok.encode(r.text or "", add_special_tokens=False).ids + [1] for r in read_table(spark, sf_small, "documents").collect()}
    assert check_packing(jobs.packed_sequences(spark, sf_small).collect(), docs) == 0


def test_chunks_encode_as_in_their_text():
    """Made-up text with contractions, marks, other scripts and combining characters."""
    texts = ["It's we'll 'S $$'s a1b22 x…! «Éa» H̱a é   nb sp ½ ª µ ŒUVRE 日本 🙂 ﬁ \x0b\x1c\x85 <|endoftext|> a<|x|>", "", " \n", "ÀÉ-ß''t'", "don't DON'T İI"]
    texts += ["ÃÃ Ã× ã÷ã ÞþŸÿ", "1234 12a3 a1!!?? ...", "𝔘𝔫 🤖🤖a b'", "x\u0301y Ａ\u3000b", *[f"word{k} ends{k % 7}," for k in range(300)]]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = [[], *[tokenizer().encode(t, add_special_tokens=False).ids for t in texts]]
    for cached in (packing.CachedTokenizer(path), packing.CachedTokenizer(path, most=20)):
        for some in (slice(None), slice(0, 9), slice(None)):  # the second cache forgets most parts in between
            column = pa.array([None, *[t.encode() for t in texts]][some], pa.binary())
            assert [x.tolist() for x in cached.encode(column)] == want[some]
        assert len(cached.hashes) <= cached.most


def test_levels_minimise_the_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = packing.Packer(32, open_windows=50)
    done = 0
    for doc in range(2000):
        size = int(rng.integers(1, 32))
        options = {h: sum(int(c) ** 2 for c in (lambda n: [n.__setitem__(h, n[h] - 1) if h else None, n.__setitem__(h + size, n[h + size] + 1), n][2])(packer.counts.copy())[1:32])
                   for h in range(33 - size) if h == 0 or packer.counts[h]}
        level = packer.level_for(size)
        assert options[level] == min(options.values())
        done += sum(sum(len(p[2]) for p in w) == 32 for w in packer.add(doc, np.zeros(size, np.uint32)))
    assert done > 900 and packer.n_open <= 50


def test_packing_odd_rows(spark):
    rows = [(1, None, 0), (1, "", 0), (None, "a b", 1), (2, "word " * 300_000, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = packing.pack_documents(docs).collect()
    assert sum(r.length for r in got) == 1 + 1 + 3 + 300_001 and all(len(r.ids) == r.length for r in got)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, sf_small):
    pages = {r.page_id: (r.html or "").encode() for r in read_table(spark, sf_small, "pages").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    rows = jobs.archived_pages(spark, sf_small).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        own = first[payload] == r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if own else ("revisit", first[payload]))


def test_archives_of_odd_pages(spark, scratch_dir):
    """Made-up pages: copies, empty and null payloads, odd URLs, a repeated row, a null id."""
    rows = [(3, "http://a/ü\r\nX: 1", "same"), (2, None, "same"), (5, "u", None), (4, "u", ""), (4, "u", ""), (None, "v", "lone\r\n\r\nx"), (7, "w", "é" * 500_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packages = archives.write_archives(pages, scratch_dir)
    got = {(r.record_id, r.record_type): r for r in archives.read_records(archives.list_records(packages)).collect()}
    assert set(got) == {("3", "revisit"), ("2", "response"), ("5", "revisit"), ("4", "response"), ("", "response"), ("7", "response")}
    assert got["3", "revisit"].refers_to == "2" and got["3", "revisit"].url == "http://a/ü\r\nX: 1" and got["3", "revisit"].payload_bytes == 4
    assert bytes(got["", "response"].payload) == b"lone\r\n\r\nx" and bytes(got["7", "response"].payload) == "é".encode() * 500_000
    assert sum(r.records for r in packages.collect()) == len(rows)
    for r in packages.collect():  # other readers can open the packages
        assert zipfile.ZipFile(r.path).testzip() is None
    assert archives.write_archives(pages.limit(0), scratch_dir).count() == 0


def test_zip_directory_with_64_bit_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"x" * 40)
        package.writestr("b/c", b"second")
        package.writestr("packed", b"z" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a note"
    raw = file.getvalue()
    assert b"PK\x06\x06" in raw
    members = archives.zip_members(file, len(raw))
    assert {n: raw[a:a + s] for n, (a, s) in members.items()} == {"a": b"x" * 40, "b/c": b"second"}
    with pytest.raises(ValueError):
        archives.zip_members(io.BytesIO(b"none"), 4)


def test_recall_against_brute_force(spark, sf_tiny):
    folder = os.path.join(os.path.dirname(sf_tiny), "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect() if r.embedding]
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    got = defaultdict(list)
    for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    asked = [i for i in ids.tolist() if i % 20 == 0]
    assert sorted(got) == sorted(asked)
    hits = 0
    for q in asked:
        scores = points @ points[ids == q][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        hits += len({ids[i] for i in order} & {i for i, _ in got[q]})
        assert len(got[q]) == 20 and [s for _, s in got[q]] == sorted((s for _, s in got[q]), reverse=True)
        assert all(s == pytest.approx(float(scores[ids == i][0]), abs=1e-12) for i, s in got[q])
    assert hits / (20 * len(asked)) >= 0.9


def test_search_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0])]
    rows += [(k, [0.5, 0.5]) for k in range(10, 600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.search(table, F.col("vec_id").isin(0, 3, 20), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2.0), (0, 2, 10, 0.5), (0, 3, 11, 0.5), (20, 1, 1, 1.0), (20, 2, 0, 0.5), (20, 3, 10, 0.5)]
    assert neighbours.search(table.limit(0), F.lit(True)).count() == 0
    assert len(neighbours.search(table.where("vec_id < 2"), F.lit(True)).collect()) == 2
