"""Licence notices in text: an exact set-similarity join of stretches of text with licence templates.

A window of words slides over each text, for each template twice as long as the template, whatever the
line breaks. It matches if it holds at least a given share of the template's distinct words. Words are
ordered by how often the whole corpus uses them. A window that matches must hold one of a template's
rarest words (the prefix), so only the surroundings of these are looked at. Texts of too few words (length)
and rare words with too few of the template's words within reach (position) are passed over. None of this
loses a match. A notice must also hold the words that tell its licence from others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skypulse.llm.words import PLAIN, Words, lookup, slices, words

CONTAINMENT = 0.8
WINDOW = 2  # times the template's words

# Phrases whose presence names a licence.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Usual notices of well-known licences.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]

# Words that tell a licence from others: a notice holds those of them that its template has.
NAMING = {"apache": "apache", "gpl": "gnu general program", "lgpl": "lesser", "mit": "mit permission", "bsd": "redistribution", "mpl": "mozilla",
          "cc-by": "creative attribution", "cc-by-nc": "nc", "cc0": "waived"}

FOUND_TYPE = ("struct<n_words:bigint,phrases:array<struct<first:bigint,label:string>>,"
              "blocks:array<struct<first:bigint,stop:bigint,label:string,containment:double>>>")


def _codes(text: str) -> np.ndarray:
    return words(pa.array([text]), PLAIN).hashes


def count_template_words(docs: DataFrame, templates: list[tuple[str, str]], text_col: str = "text") -> dict[int, int]:
    """How often the corpus uses each word of the templates."""
    known = np.unique(np.concatenate([_codes(t) for _, t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for i, j in slices(batch.column(0)):
                at = lookup(known, words(batch.column(0).slice(i, j - i), PLAIN).hashes)
                total += np.bincount(at[at >= 0], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], ["word", "n"])

    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word bigint, n bigint")
    counts = {r.word: r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {int(code): counts.get(k, 0) for k, code in enumerate(known)}


@dataclass
class Template:
    """A template's distinct words, rarest first."""

    label: str
    codes: np.ndarray
    least: int  # words that a matching window has in common with it
    window: int  # words
    naming: np.ndarray  # words that a match can't do without

    @property
    def prefix(self) -> np.ndarray:
        return self.codes[:len(self.codes) - self.least + 1]


def order_templates(templates: list[tuple[str, str]], counts: dict[int, int], containment: float) -> list[Template]:
    out = []
    for label, text in templates:
        found = _codes(text).tolist()
        codes = sorted(set(found), key=lambda c: (counts.get(c, 0), c))
        if codes:
            naming = [c for c in _codes(NAMING.get(label, "")).tolist() if c in codes]
            out.append(Template(label, np.array(codes, np.uint64), max(1, int(np.ceil(containment * len(codes) - 1e-9))), WINDOW * len(found),
                                np.array(naming, np.uint64)))
    return out


def match_notices(found: Words, templates: list[Template]) -> list[tuple[int, int, str, float]]:
    """(first word, end, label, containment) of every stretch whose windows hold enough of a template.

    Windows that start at successive words and all match are one stretch, with the highest containment.
    """
    if not templates:
        return []
    known = np.unique(np.concatenate([t.codes for t in templates]))
    at = lookup(known, found.hashes)
    places = np.flatnonzero(at >= 0)
    codes, rows = at[places], np.searchsorted(found.first, places, side="right") - 1
    places, begins = places + rows, found.first[rows] + rows  # one free place after each row keeps stretches apart
    out = []
    for t in templates:
        own = np.flatnonzero(np.isin(known, t.codes)[codes])
        long = np.diff(found.first)[rows] >= t.least
        hits = places[np.isin(known, t.prefix)[codes] & long]
        within = np.searchsorted(places[own], hits + t.window) - np.searchsorted(places[own], hits - t.window, side="right")
        hits = hits[within >= t.least]
        if not len(hits):
            continue
        own = own[np.searchsorted(hits, places[own] - t.window, side="right") < np.searchsorted(hits, places[own] + t.window)]
        p, code = places[own], codes[own]
        order = np.argsort(code, kind="stable")
        again = np.flatnonzero(code[order[1:]] == code[order[:-1]])
        before = np.full(len(p), -1)
        before[order[again + 1]] = p[order[again]]
        # A word is the first of its kind in the windows that start after the one before it.
        since = np.maximum(np.maximum(before, p - t.window) + 1, begins[own])
        starts, back = np.unique(np.concatenate([since, p + 1]), return_inverse=True)
        held = np.cumsum(np.bincount(back, np.repeat([1, -1], len(p)), len(starts))).astype(int)
        edges = np.flatnonzero(np.diff(held >= t.least, prepend=False))  # the last window holds nothing
        for i, j in edges.reshape(-1, 2).tolist():
            a = int(np.searchsorted(p, starts[i]))
            row = rows[own[a]]
            b = int(np.searchsorted(p, min(starts[j] - 1 + t.window, found.first[row + 1] + row)))
            if np.isin(t.naming, known[code[a:b]]).all():
                out.append((int(p[a] - row), int(p[b - 1] - row) + 1, t.label, int(held[i:j].max()) / len(t.codes)))
    return sorted(out)


def match_phrases(found: Words, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(first word, label) of every place in a row where a phrase's words stand one after another."""
    rows, out = found.rows(), []
    for phrase, label in phrases.items():
        codes = _codes(phrase)
        at = np.flatnonzero(found.hashes[:max(0, len(found.hashes) - len(codes) + 1)] == codes[0])
        for k, code in enumerate(codes[1:], 1):
            at = at[(found.hashes[at + k] == code) & (rows[at + k] == rows[at])]
        out += [(int(i), label) for i in at]
    return sorted(out)


def find_licences(docs: DataFrame, text_col: str = "text", templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None, containment: float = CONTAINMENT, into: str = "licences") -> DataFrame:
    """Add column `into`: n_words, the places of licence phrases, and the blocks of words that match a template.

    Words are runs of ASCII letters, ASCII digits and characters beyond ASCII, A-Z lowered; positions
    count words from 0. Null and empty texts have none. The column replaces one of the same name.
    """
    templates, phrases = TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases
    ordered = order_templates(templates, count_template_words(docs, templates, text_col) if templates else {}, containment)

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for i, j in slices(column):
                found = words(column.slice(i, j - i), PLAIN)
                rows = [{"n_words": int(n), "phrases": [], "blocks": []} for n in np.diff(found.first)]
                row_of = lambda at: int(np.searchsorted(found.first, at, side="right")) - 1
                for at, label in match_phrases(found, phrases):
                    rows[r := row_of(at)]["phrases"].append({"first": at - int(found.first[r]), "label": label})
                for at, stop, label, share in match_notices(found, ordered):
                    base = int(found.first[r := row_of(at)])
                    rows[r]["blocks"].append({"first": at - base, "stop": stop - base, "label": label, "containment": share})
                out += rows
            yield pa.array(out, type=kind)

    kind = pa.struct([("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))),
                      ("blocks", pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("containment", pa.float64())])))])
    return docs.withColumn(into, F.arrow_udf(find, FOUND_TYPE).asNondeterministic()(F.col(text_col).cast("binary")))
