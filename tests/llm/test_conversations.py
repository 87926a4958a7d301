"""Repairs against all possible edits of short conversations. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from skypulse.llm import conversations as C

GOOD = re.compile(r"(s?(ua)+)?\Z")
TRUE = C.Costs()


def _all_repairs(turns, costs, most_inserts=2):
    """Every way of editing `turns` (role initial, fault) into a good conversation: (cost, edits)."""
    slots = len(turns) + 1
    for inserts in product(range(most_inserts + 1), repeat=slots):
        for edits in product("KRD", repeat=len(turns)):
            cost, audit, options = 0, "", [""]
            for k in range(slots):
                audit += "I" * inserts[k]
                cost += costs.insert * inserts[k]
                for _ in range(inserts[k]):
                    options = [o + x for o in options for x in "ua"]
                if k < len(turns):
                    (role, fault), edit = turns[k], edits[k]
                    audit += edit
                    if edit == "D":
                        cost += costs.delete
                        continue
                    cost += (costs.rerole if edit == "R" else 0) + (costs.truncated if fault == "truncated" else 0)
                    if fault in ("blank", "duplicate"):
                        cost = 1 << 40
                    options = [o + x for o in options for x in (role or "x" if edit == "K" else "ua")]
            if any(GOOD.match(o) for o in options):
                yield cost, audit


@pytest.mark.parametrize("costs", [TRUE, C.Costs(rerole=3, delete=4, insert=1, truncated=2), C.Costs(rerole=1, delete=9, insert=1, truncated=0)])
def test_cheapest_of_all_edits(costs):
    rng = np.random.default_rng(4)
    search = C.Survivors(costs)
    for k in range(60):
        turns = [(str(rng.choice(["s", "u", "a", "u", "a", ""])), str(rng.choice(["", "", "", "blank", "duplicate", "truncated"])))
                 for _ in range(1 + k % 3 if k else 4)]
        certain = [e for turn in turns for e in search.add(*turn)]
        cost, rest, end = search.finish()
        assert (cost, "".join(certain + rest) + end) == min(_all_repairs(turns, costs))


def test_only_undecided_turns_are_held():
    search = C.Survivors(TRUE)
    told, widest = 0, 0
    for k in range(20_000):
        told += len(search.add("ua"[k % 2] if k % 7 else "s", "truncated" if k % 11 == 0 else ""))
        widest = max(widest, k + 1 - told)
    assert widest < 100


def _by_hand(turns):
    """One conversation as a list of (turn, role, text), repaired by trying all edits."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, kinds, faults = set(), [], []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append((role[:1] if role[:1] in ("s", "u", "a") else "", fault))
        faults.append(fault)
    cost, audit = min(_all_repairs(kinds, TRUE, 1))
    kept, left = [], iter(turns)
    for edit in audit:
        _, role, text = next(left)
        if edit == "R":
            role = "assistant" if kept and kept[-1][0] == "u" else "user"
        if edit != "D":
            kept.append(f"{role}:{text}")
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [t[1][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *[faults.count(f) for f in C.FAULTS[1:]], illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_conversations_with_odd_rows(spark):
    rng = np.random.default_rng(8)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Ends so. \t", "é.", "long " * 3000 + "."]
    rows = [(None if rng.random() < 0.1 else int(rng.integers(40)), None if rng.random() < 0.1 else int(rng.integers(9)),
             [None, "user", "assistant", "system", "user", "assistant", "tool", ""][rng.integers(8)], None if rng.random() < 0.1 else str(rng.choice(texts)), "x")
            for _ in range(130)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, edit string").repartition(4)
    edits = C.repair_conversations(turns)
    by_conv = {}
    for conv, turn, role, text, _ in rows:
        by_conv.setdefault(conv, []).append((turn, role or "", text or ""))
    by_conv = {k: v for k, v in by_conv.items() if len(v) <= 4}
    got = {r[0]: tuple(r)[1:] for r in C.summarise_repairs(edits).collect()}
    assert len(by_conv) > 15 and set(got) == {r[0] for r in rows}
    for conv, said in by_conv.items():
        assert got[conv] == _by_hand(said), said
    assert C.summarise_repairs(C.repair_conversations(turns.limit(0))).count() == 0


def test_a_good_conversation_stays(spark):
    said = [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hello!"), ("user", "Bye."), ("assistant", "Bye!")]
    turns = spark.createDataFrame([(1, k, *s) for k, s in enumerate(said)], "conv_id int, turn int, role string, text string")
    got = C.repair_conversations(turns).collect()
    assert [(r.edit, r.role, r.text) for r in got] == [("K", *s) for s in said]
    assert [r.cost for r in got] == [None] * 4 + [0]
