"""Benchmark decontamination: find test passages in training text, then drop documents or spans.

The normalised n-grams of the benchmark form a hash set that every task receives. A task hashes the
words of its documents, slides a window over them, looks each window up, and compares the words of
every hit before it counts. Documents never leave their partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypulse.llm.words import PLAIN, Words, lookup, mix, powers, slices, words

WINDOW_WORDS = 13
BROADCAST_BYTES = 64 << 20
FOUND_TYPE = "struct<n_words:bigint,spans:array<struct<first:bigint,stop:bigint,start_byte:bigint,end_byte:bigint>>,items:array<string>>"

_STEP = 0xD6E8FEB86659FD93
_UP = powers(_STEP, 1 << 16)
_DOWN = powers(pow(_STEP, -1, 1 << 64), 1 << 16)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every `size` consecutive word hashes, by their position."""
    out = np.empty(max(0, len(hashes) - size + 1), dtype=np.uint64)
    step = len(_UP) - size
    for i in range(0, len(out), step):
        part = hashes[i:i + step + size - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        n = len(part) - size + 1
        out[i:i + n] = mix((sums[size:] - sums[:n]) * _DOWN[:n])
    return out


class Passages:
    """The windows of some benchmark items, by their length in words."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        found: dict[int, dict[int, tuple[tuple[bytes, ...], set]]] = defaultdict(dict)
        for item, text in items:
            tokens = words(pa.array([text], pa.binary()), PLAIN)
            if not len(tokens.starts):
                continue
            size = min(window, len(tokens.starts))
            said = [tokens.text(i) for i in range(len(tokens.starts))]
            for i, code in enumerate(window_hashes(tokens.hashes, size).tolist()):
                found[size].setdefault(code, (tuple(said[i:i + size]), set()))[1].add(item)
        self.sizes = {size: (np.array(sorted(by_code), dtype=np.uint64), [by_code[c] for c in sorted(by_code)])
                      for size, by_code in found.items()}

    def find(self, doc: Words) -> list[tuple[int, int, set]]:
        """(position of the first word, words, items) of every window that occurs within one row."""
        rows, hits = doc.rows(), []
        for size, (codes, told) in self.sizes.items():
            at = lookup(codes, window_hashes(doc.hashes, size))
            for i in np.flatnonzero(at >= 0).tolist():
                said, items = told[at[i]]
                if rows[i] == rows[i + size - 1] and all(doc.text(i + k) == w for k, w in enumerate(said)):
                    hits.append((i, size, items))
        return sorted(hits, key=lambda hit: hit[0])


def _finder(passages) -> Column:
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = passages.value
        for column in columns:
            out = []
            for i, j in slices(column):
                doc = words(column.slice(i, j - i), PLAIN)
                spans, items = defaultdict(list), defaultdict(set)
                for at, size, ids in known.find(doc):
                    row = int(np.searchsorted(doc.first, at, side="right")) - 1
                    first = at - int(doc.first[row])
                    if spans[row] and first <= spans[row][-1][1]:
                        spans[row][-1][1] = max(spans[row][-1][1], first + size)
                    else:
                        spans[row].append([first, first + size])
                    items[row] |= {x for x in ids if x is not None}
                from_byte = np.concatenate([[0], np.cumsum(_row_bytes(column.slice(i, j - i)))])
                for row in range(j - i):
                    base = int(doc.first[row])
                    out.append({"n_words": int(doc.first[row + 1]) - base, "items": sorted(items.get(row, ())), "spans": [
                        {"first": a, "stop": b, "start_byte": int(doc.starts[base + a] - from_byte[row]),
                         "end_byte": int(doc.ends[base + b - 1] - from_byte[row])} for a, b in spans.get(row, ())]})
            yield pa.array(out, type=_arrow_type())

    return F.arrow_udf(find, FOUND_TYPE)


def _row_bytes(column: pa.Array) -> np.ndarray:
    from skypulse.llm.words import column_bytes

    return np.diff(column_bytes(column)[1])


def _arrow_type() -> pa.DataType:
    span = pa.struct([(n, pa.int64()) for n in ("first", "stop", "start_byte", "end_byte")])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])


def _benchmark_parts(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list]:
    """The benchmark in parts of bounded size, each small enough to send to every task."""
    part, held = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        if text is None:
            continue
        part.append((item, bytes(text)))
        held += len(text)
        if held >= size:
            yield part
            part, held = [], 0
    yield part


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS, broadcast_bytes: int = BROADCAST_BYTES,
                  into: str = "passages") -> DataFrame:
    """Add column `into`: the words of each document that lie in a benchmark window, and the items met.

    Words are runs of ASCII letters, ASCII digits and characters beyond ASCII, with A-Z lowered. A
    window is `window` consecutive words of an item; an item of fewer words is one window. The
    column holds n_words, the merged `spans` (words `first` to `stop`, bytes `start_byte` to
    `end_byte`) and the sorted `items`. It replaces a column of the same name.

    The benchmark reaches the tasks in parts of at most about `broadcast_bytes` of text, one pass
    over the documents for each, so its size is not limited by memory. Null or empty texts have no
    words and no spans; items without words, or without an id, name nothing; repeated items count
    once; an empty benchmark marks nothing.
    """
    sc = docs.sparkSession.sparkContext
    merged = None
    for part in _benchmark_parts(benchmark, item_col, item_text_col, broadcast_bytes):
        found = _finder(sc.broadcast(Passages(part, window))).asNondeterministic()(F.col(text_col).cast("binary"))
        if merged is None:
            docs, merged = docs.withColumn(into, found), True
            continue
        docs = docs.withColumn(f"{into}_more", found).withColumn(into, F.struct(
            F.col(f"{into}.n_words"), _merge_spans(F.concat(f"{into}.spans", f"{into}_more.spans")).alias("spans"),
            F.array_sort(F.array_union(f"{into}.items", f"{into}_more.items")).alias("items"))).drop(f"{into}_more")
    return docs


def _merge_spans(spans: Column) -> Column:
    """Join spans that overlap or touch."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["stop"], span["stop"]).alias("stop"),
                          last["start_byte"].alias("start_byte"), F.greatest(last["end_byte"], span["end_byte"]).alias("end_byte"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["first"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
                          F.concat(done, F.array(span)))

    kind = "array<struct<first:bigint,stop:bigint,start_byte:bigint,end_byte:bigint>>"
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def n_hit(into: str = "passages") -> Column:
    """The number of a document's words that lie in benchmark windows."""
    return F.aggregate(f"{into}.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["first"])


def is_contaminated(into: str = "passages") -> Column:
    """At least a twentieth of the document's words are benchmark text."""
    return (n_hit(into) > 0) & (20 * n_hit(into) >= F.col(f"{into}.n_words"))


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the marked spans; what stood around a span stays as it was."""
    raw = text.cast("binary")
    kept = F.aggregate(
        spans, F.struct(F.lit(b"").alias("text"), F.lit(0).cast("bigint").alias("at")),
        lambda done, s: F.struct(F.concat(done["text"], F.substring(raw, (done["at"] + 1).cast("int"), (s["start_byte"] - done["at"]).cast("int"))).alias("text"),
                                 s["end_byte"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(raw, (done["at"] + 1).cast("int"), F.lit(2**31 - 1))))
    return kept.cast("string")


def remove_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", spans_only: bool = False,
                         **options) -> DataFrame:
    """The documents without contaminated ones; with `spans_only`, all documents without the spans."""
    marked = find_passages(docs, benchmark, text_col, into="_passages", **options)
    if spans_only:
        cut = F.when(F.size("_passages.spans") > 0, without_spans(F.col(text_col), F.col("_passages.spans"))).otherwise(F.col(text_col))
        return marked.withColumn(text_col, cut).drop("_passages")
    return marked.where(~is_contaminated("_passages")).drop("_passages")
