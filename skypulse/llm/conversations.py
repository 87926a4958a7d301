"""Repair of conversations by the cheapest edits that make their turns alternate.

A good conversation may open with a system turn; then user and assistant take turns, and the assistant has
the last word. Each turn can be kept, given the other role or deleted, and empty turns can be inserted. A
Viterbi search finds the cheapest edits. For each state (who spoke last) one way of editing survives, held
in a tree of backpointers. A branch goes once no survivor needs it, and what comes before the point where
all survivors meet is certain and leaves the tree at once. So memory follows the undecided turns, not the
conversation's length.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
# State after each turn that may follow: 0 before the first one, else the last speaker.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
EXPECTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}
FAULTS = ("", "blank", "duplicate", "truncated")
BATCH = 2048

_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Costs:
    """What each edit costs; keeping is free. `truncated` comes on top for a cut-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _inserted(costs: Costs) -> dict[tuple[int, int], tuple[int, str]]:
    """Cost and edits of getting from state to state by insertions alone."""
    ways = {(q, q): (0, "") for q in EXPECTED}
    for q in EXPECTED:
        at = q
        for n in (1, 2):
            at = AFTER[at, EXPECTED[at][0]]
            ways.setdefault((q, at), (n * costs.insert, n * INSERT))
    return ways


def possible_edits(costs: Costs) -> dict[tuple[str, str], list[list[tuple[int, int, str]]]]:
    """For a turn by its role's initial and its fault, and for each state before it: (state, cost, edits)."""
    moves = {}
    for role, fault in product(["s", "u", "a", ""], FAULTS):
        best: dict[tuple[int, int], tuple[int, str]] = {}
        for (q, at), (cost, edits) in _inserted(costs).items():
            ways = [(at, costs.delete, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated if fault == "truncated" else 0
                ways.append((AFTER[at, EXPECTED[at][0]], costs.rerole + extra, REROLE))
                if (at, role) in AFTER:
                    ways.append((AFTER[at, role], extra, KEEP))
            for to, more, edit in ways:
                best[q, to] = min(best.get((q, to), (1 << 60, "")), (cost + more, edits + edit))
        moves[role, fault] = [[(to, *way) for (q, to), way in best.items() if q == state] for state in EXPECTED]
    return moves


class _Node:
    """The edits of one turn; `children` counts the ways that go on from here."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: _Node | None, edits: str) -> None:
        self.parent, self.edits, self.children = parent, edits, []


class Survivors:
    """The cheapest edits into each state; of equally cheap ones, the first in ASCII order.

    Survivors are ranked by their whole undecided edits. None is the start of another, as each has edited
    the same turns and ends with one. So the rank and the new edits compare as the whole texts would.
    """

    def __init__(self, costs: Costs) -> None:
        self.moves, self.inserted = possible_edits(costs), _inserted(costs)
        # The most that any continuation can cost more from one state than from another: an insertion leads
        # from one speaker to the other, and a system turn that only an unopened conversation takes can go.
        self.detours = [(3, 0, costs.delete), (3, 1, 0), (3, 2, costs.insert), (2, 3, costs.insert),
                        (2, 0, costs.insert + costs.delete), (2, 1, costs.insert)]
        self.restart()

    def restart(self) -> None:
        self.root = _Node(None, "")
        self.tips = {0: (0, 0, self.root)}  # state: cost, rank, node

    def add(self, role: str, fault: str) -> list[str]:
        """Take the next turn; returns the edits of earlier turns that are now certain, one text for each."""
        best: dict[int, tuple] = {}
        for q, (cost, rank, node) in self.tips.items():
            for to, more, edits in self.moves[role, fault][q]:
                way = (cost + more, rank, edits)
                if to not in best or way < best[to][0]:
                    best[to] = way, node
        for near, far, detour in self.detours:
            if near in best and far in best and best[far][0][0] > best[near][0][0] + detour:
                del best[far]  # nothing can make up for its cost
        old, self.tips = self.tips, {}
        for rank, (to, ((cost, _, edits), node)) in enumerate(sorted(best.items(), key=lambda x: x[1][0][1:])):
            node.children.append(_Node(node, edits))
            self.tips[to] = cost, rank, node.children[-1]
        for _, _, node in old.values():
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        certain = []
        while len(self.root.children) == 1 and self.root.children[0].children:  # the last turn stays open
            self.root = self.root.children.pop()
            self.root.parent = None
            certain.append(self.root.edits)
        return certain

    def finish(self) -> tuple[int, list[str], str]:
        """The total cost, the edits of all turns still open, and the insertions at the end."""
        (cost, _, edits), node = min((((cost + more, rank, edits), node) for q, (cost, rank, node) in self.tips.items()
                                      for end in ENDS if (q, end) in self.inserted for more, edits in [self.inserted[q, end]]),
                                     key=lambda x: x[0])
        left = []
        while node.parent:
            left.append(node.edits)
            node = node.parent
        self.restart()
        return cost, left[::-1], edits


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: Costs = Costs()) -> DataFrame:
    """One row for each turn and insertion, in order: what the edit is, and role and text after it.

    (conversation, turn, edit, role, text, fault, illegal, cost). `edit` is K for kept, R for given another
    role, D for deleted, I for inserted. `fault` is the first that holds: blank; duplicate of an earlier
    turn of the conversation; truncated, when no `.`, `!` or `?` ends it. Blank and duplicate turns are
    always deleted. `illegal` marks a turn whose role could not follow the one before. `cost` is the whole
    conversation's and stands in its last row. A role counts by its initial.

    Turns are taken by number, nulls first, then by role and text. Null roles and texts are empty, a null
    conversation is one of its own, and repeated rows are duplicates. Other columns are not read. The rows
    of a conversation follow each other in one partition. However long it is, it passes through as a
    stream: Spark's sorts spill, and the search holds undecided turns only.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    said = F.rtrim("text", F.lit(_SPACE))
    copies = Window.partitionBy("conv", "role", "text").orderBy("turn")
    fault = (F.when(said == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    rows = rows.repartition("conv").withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text")
    kind = turns.schema[conv_col].dataType.simpleString()
    names = ["turn", "edit", "role", "text", "fault", "illegal", "cost"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, held, out = Survivors(costs), deque(), []
        conv, state, conv_type = None, 0, None
        last = None  # the initial of the turn before, in an open conversation

        def write(certain: list[str], end: str = "", cost: int | None = None) -> None:
            nonlocal state
            for edits in [*certain, end]:
                for edit in edits:
                    if edit == INSERT:
                        row = [None, INSERT, EXPECTED[state], "", "", False]
                    else:
                        turn, role, text, fault, illegal = held.popleft()
                        row = [turn, edit, EXPECTED[state] if edit == REROLE else role, text, fault, illegal]
                    if edit != DELETE:
                        state = AFTER[state, row[2][0]]
                    out.append([conv, *row, None])
            if cost is not None:
                out[-1][-1], state = cost, 0

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 8
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [conv_type, *types])], [conv_col, *names])

        def finish() -> None:
            cost, certain, end = search.finish()
            write(certain, end, cost)

        for part in batches:
            conv_type = part.column(0).type
            for name, turn, role, text, fault in zip(*(part.column(c).to_pylist() for c in ("conv", "turn", "role", "text", "fault"))):
                if last is not None and name != conv:
                    finish()
                    last = None
                conv, initial = name, role[:1]
                held.append((turn, role, text, fault, last is not None and last + initial not in ("su", "ua", "au")))
                last = initial
                write(search.add(initial if initial in "sua" else "", fault))
                if len(out) >= BATCH:
                    yield batch()
        if last is not None:
            finish()
            yield batch()

    schema = f"`{conv_col}` {kind}, turn bigint, edit string, role string, text string, fault string, illegal boolean, cost bigint"
    return rows.select("conv", "turn", "role", "text", "fault").mapInArrow(repair, schema)


def summarise_repairs(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of `repair_conversations`: its faults, edits and a digest of the result.

    `gaps` counts the turn numbers missing between the first and the last. `audit` holds the edits in order.
    `repaired_sha256` is that of `role:text` of all turns that stay, joined by newlines.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kind = edits.schema[conv_col].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, audit, digest, previous, stays = dict.fromkeys(names[:5], 0), [], hashlib.sha256(), None, False
        for part in batches:
            done = []
            for conv, turn, edit, role, text, fault, illegal, cost in zip(*(c.to_pylist() for c in part.columns)):
                if turn is not None and turn != previous:
                    counts["gaps"] += 0 if previous is None else turn - previous - 1
                    previous = turn
                if fault:
                    counts[fault] += 1
                counts["illegal"] += illegal
                audit.append(edit)
                if edit != DELETE:
                    digest.update((stays * "\n" + f"{role}:{text}").encode())
                    stays = True
                if cost is not None:
                    done.append((conv, *counts.values(), cost, "".join(audit), digest.hexdigest()))
                    counts, audit, digest, previous, stays = dict.fromkeys(names[:5], 0), [], hashlib.sha256(), None, False
            columns = list(zip(*done)) or [[]] * 9
            types = [part.column(0).type, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [conv_col, *names])

    schema = f"`{conv_col}` {kind}, " + ", ".join(f"{n} bigint" for n in names[:6]) + ", audit string, repaired_sha256 string"
    return edits.select(conv_col, "turn", "edit", "role", "text", "fault", "illegal", "cost").mapInArrow(summarise, schema)
