"""Licences, personal data and shards against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import re
import textwrap
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skypulse.llm import jobs, licences, pii, sharding
from skypulse.session import read_table

# All texts, names and numbers in this module are made up for the tests.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_phrases(text):
    w = split(text)
    return len(w), sorted((i, label) for p, label in licences.PHRASES.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split())


def brute_identifiers(text):
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([\x20-]?[0-9])+", 16, 19), (3, r"\+[0-9][\x20().0-9-]+[0-9]", 8, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or pii.luhn(digits)):
                out.append((kind, *m.span()))
    return sorted(out)


def test_licence_phrases_match_brute_force(spark, sf_small):
    docs = {r.doc_id: r.text for r in read_table(spark, sf_small, "documents").collect()}
    rows = jobs.licence_notices(spark, sf_small).collect()
    assert len(rows) == len(docs) and any(r.n_base for r in rows)
    for r in rows:
        n, places = brute_phrases(docs[r.doc_id])
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({p for _, p in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_every_window_above_the_threshold_matches(spark):
    texts = [
        "intro\n\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files\n\nend",
        "licensed under the apache thing, version 2.0", "permission to speak", "", None, "redistribution\n" * 3,
        "x " * 300_000 + "\nThis Source Code Form is subject to the terms of the Mozilla Public License", "mit mit mit license",
        "This work is licensed under the GNU General Public License. " * 3 + "other words " * 30 + "Released under the MIT License",
        *(textwrap.fill(f"{'Some words before it. ' * 9}{text}, and some after it.", width)
          for label, text in licences.TEMPLATES if label in ("bsd", "gpl") for width in (40, 104, 107, 110, 116, 120)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("licences", F.lit(1))
    for r in licences.find_licences(docs).collect():
        w, want = split(r.text), []
        for label, text in licences.TEMPLATES:
            t, size = set(split(text)), 2 * len(split(text))
            shares = [len(t & set(w[i:i + size])) / len(t) for i in range(len(w))] if t & set(w) else []
            naming = t & set(licences.NAMING.get(label, "").split())
            for fits, run in itertools.groupby(range(len(shares)), lambda i: shares[i] >= 0.8):
                run = list(run)
                if fits and naming <= set(w[run[0]:run[-1] + size]):
                    want.append((label, round(max(shares[i] for i in run), 9)))
        want.sort()
        if "Redistribution and" in (r.text or ""):
            assert ("bsd", 1.0) in want
        assert sorted((b.label, round(b.containment, 9)) for b in r.licences.blocks) == want
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_other_licences_get_no_false_label(spark):
    texts = ["Released under the Apache License", "Licensed under the Mozilla Public License, Version 2.0", "Licensed under CC BY 4.0",
             "This work is licensed under the Eclipse Public License", "Released under the MIT License", "Licensed under CC BY-NC 4.0"]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [{b.label for b in r.licences.blocks} for r in found] == [set(), set(), set(), set(), {"mit"}, {"cc-by-nc"}]


def test_plain_identifiers_match_brute_force(spark, sf_small):
    docs = {r.doc_id: r.text for r in read_table(spark, sf_small, "documents").collect()}
    rows = jobs.personal_data(spark, sf_small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = brute_identifiers(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in range(4)]
        said = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert set(said.split(",")) - {""} <= set(r.spans.split(","))


@pytest.mark.parametrize("text", [
    "a@b.c_d@e.f a@@b.c @x.y a@b a.b@c-d.e.f.", "1.2.3.4.5.6.7.8 999.1.1.1 1.1.1.1 0001.2.3.4 01.2.3", "4111 1111-1111 1111 5",
    "4111111111111111 4111-1111-1111-1111", "+1 (017) 555-7713, +12 +1234567 +1-2-3-4-5-6-7-8-", "1" * 4000 + ".1.1.1", "é a@b.cé", "@" * 300, ""])
def test_plain_identifiers_in_hard_texts(text):
    assert sorted(pii.find_plain(text)) == brute_identifiers(text)


@pytest.mark.parametrize("text,kind,found", [
    ("write to jane dot doe at example dot com today", "email", "jane dot doe at example dot com"),
    ("write to jane.doe (at) example [dot] org, please", "email", "jane.doe (at) example [dot] org"),
    ("write to jane.doe (at) example.org, please", "email", "jane.doe (at) example.org"),
    ("an anecdote: jane [at] example.org", "email", "jane [at] example.org"),
    ("write to jane.doe at example.org", "email", "jane.doe at example.org"),
    ("write to jane@example dot org", "email", "jane@example dot org"),
    ("an anecdote: look at example.org", None, None), ("J.Smith at 10.30", None, None), ("x" * 400_000 + " at home (at) last.", None, None),
    ("mаil: jоe@exаmple.com", "email", "jоe@exаmple.com"),  # Cyrillic а and о
    ("ip １９２.168.0.1 here", "ip", "１９２.168.0.1"),
    ("card four one one one one one one one one one one one one one one one ok", "card", "four one one one one one one one one one one one one one one one"),
    ("call +one", None, None), ("we met at noon dot", None, None), ("look at the dot", None, None), ("été à la plage", None, None)])
def test_disguised_identifiers_map_back(text, kind, found):
    spans = [(pii.KINDS[k], text[a:b]) for k, a, b, _ in pii.find_identifiers(text)]
    assert spans == ([(kind, found)] if kind else [])


def test_redaction_and_odd_rows(spark):
    rows = [(1, "to a@b.de or 1.2.3.4!", 5), (1, "to a@b.de or 1.2.3.4!", 5), (None, None, None), (2, "", 0), (3, "x" * 400_000, 1)]
    docs = spark.createDataFrame(rows, "id long, text string, personal_data int")
    assert sorted((r.id or 0, len(r.personal_data)) for r in pii.find_personal_data(docs).collect()) == [(0, 0), (1, 2), (1, 2), (2, 0), (3, 0)]
    clean = {r.id: r.text for r in pii.redact_personal_data(docs).collect()}
    assert clean[1] == "to [EMAIL] or [IP]!" and clean[None] is None and clean[2] == "" and len(clean[3]) == 400_000


def test_redaction_holds_few_texts_at_a_time():
    texts = pa.array(["to a@b.de " + "x" * 4000] * 5000 + [None])  # made up for this test
    tracemalloc.start()
    clean = pii._redacted(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(clean) == 5001 and clean[4999].as_py().startswith("to [EMAIL] x") and clean[5000].as_py() is None
    assert peak < texts.nbytes / 4
    assert len(pii._redacted(texts[:0])) == 0


def test_shards_get_equal_parts_and_few_slots_move():
    names = [f"s{k}" for k in range(10)]
    table = sharding.fill_table(names, 10_007)
    sizes = [table.count(k) for k in range(10)]
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.fill_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 10_007
    with pytest.raises(ValueError):
        sharding.fill_table(names, 10_000)


def test_placement_of_all_rows(spark, sf_small):
    table = sharding.fill_table([f"shard-{k:03d}" for k in range(64)])
    rows = jobs.shard_placement(spark, sf_small).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == read_table(spark, sf_small, "documents").count()
    assert all(r.shard == f"shard-{table[r.slot]:03d}" for r in rows)
    plan = jobs.shard_placement(spark, sf_small)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    odd = spark.createDataFrame([(None, "a"), (1, None), (1, "c")], "slot long, shard string")
    placed = sharding.place_on_shards(odd, "slot", ["a", "b"], 5).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.slot_key == 1}) == 1
