"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius of others.

The terms of a text are its runs of two and of five words. Every occurrence of a term casts one vote on
each bit: for 1 or for 0, as the term's own hash says. A term thus weighs as much as it is frequent, and
texts that share much agree on most bits.

A search cuts fingerprints into one block more than the radius. Two fingerprints within the radius then
have at least one block in common. There is one table for each block, which holds the fingerprints with
this block moved to the front and sorted; what shares it lies together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skypulse.llm.storage import stored
from skypulse.llm.words import SPACED, Words, mix, slices, words

BITS = 256
RUNS = (2, 5)
RADIUS = 15
PART = 200_000

_SLICE_TERMS = 1 << 12
# Each byte of a hash as eight counters of one byte each, added up for at most 255 terms at a time.
_LANES = np.ascontiguousarray(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)).view(np.uint64)[:, 0]


def terms(found: Words, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of words and its row, in order; a row with fewer words is one run."""
    rows, counts = found.rows(), np.diff(found.first)
    n = max(0, len(found.hashes) - run + 1)
    codes = np.zeros(n, np.uint64)
    for k in range(run):
        codes = mix(codes + np.uint64(k + 1)) + found.hashes[k:n + k]
    whole = np.flatnonzero(rows[:n] == rows[run - 1:][:n]) if n else np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < run))
    alone = np.zeros(len(short), np.uint64)
    for k in range(run - 1):
        more = counts[short] > k
        alone[more] = mix(alone[more] + np.uint64(k + 1)) + found.hashes[found.first[short[more]] + k]
    owner = np.concatenate([rows[whole], short])
    order = np.argsort(owner, kind="stable")
    return mix(np.concatenate([codes[whole], alone]))[order], owner[order]


def votes(hashes: np.ndarray, owner: np.ndarray, n_rows: int, bits: int = BITS) -> np.ndarray:
    """For each row and bit, how many more of the row's terms vote for 1 than for 0; `owner` is sorted."""
    ones = np.zeros((n_rows, bits), np.int64)
    for i in range(0, len(hashes), _SLICE_TERMS):
        some, rows = hashes[i:i + _SLICE_TERMS], owner[i:i + _SLICE_TERMS]
        wide = np.stack([mix(some + np.uint64(k)) for k in range(bits // 64)], axis=1).view(np.uint8)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        place = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
        cuts = np.flatnonzero(place % 255 == 0)
        sums = np.add.reduceat(_LANES[wide], cuts, axis=0).view(np.uint8)
        at = np.searchsorted(cuts, starts)
        ones[rows[starts]] += np.add.reduceat(sums, at, axis=0, dtype=np.int64)
    return 2 * ones - np.bincount(owner, minlength=n_rows)[:, None]


def fingerprints(column: pa.Array, bits: int = BITS) -> pa.Array:
    """The fingerprint of each text as `bits / 8` bytes."""
    parts = []
    for i, j in slices(column):
        found = words(column.slice(i, j - i), SPACED)
        total = sum(votes(*terms(found, run), j - i, bits) for run in RUNS)
        packed = np.packbits(total > 0, axis=1)
        parts.append(pa.array([row.tobytes() for row in packed], pa.binary()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def fingerprint(text: Column) -> Column:
    """The SimHash of a text, as 32 bytes.

    Words are runs without ASCII white space, A-Z lowered. A text of fewer than two or five words is one
    term. Null, empty and blank texts have the fingerprint of all zeros.
    """
    @F.arrow_udf("binary")
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield fingerprints(column)

    return hashed(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits on which two fingerprints agree: 1 for equal ones, about 0.5 for unrelated texts."""
    @F.arrow_udf("double")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        known = np.array(a.is_valid()) & np.array(b.is_valid())
        x, y = (_unpack([v for v, k in zip(c.to_pylist(), known) if k]) for c in (a, b))
        out = np.full(len(known), np.nan)
        if known.any():
            out[known] = 1 - np.bitwise_count(x ^ y).sum(1) / (64.0 * x.shape[1])
        return pa.array(out, mask=~known)

    return agree(a, b)


def _unpack(raw: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(raw), np.uint64).reshape(len(raw), -1) if raw else np.zeros((0, 1), np.uint64)


def block_key(prints: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """A block as one number; the hash of its words where it crosses from one into the next."""
    used = np.flatnonzero(mask)
    keys = prints[:, used[0]] & mask[used[0]]
    for k in used[1:]:
        keys = mix(keys) + (prints[:, k] & mask[k])
    return keys


def block_tables(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of `radius + 1` blocks: its mask, its sorted values, and the fingerprints in that order."""
    bits = prints.shape[1] * 64
    edges = np.linspace(0, bits, radius + 2).astype(int)
    place, tables = np.arange(bits), []
    for a, b in zip(edges, edges[1:]):
        mask = np.packbits((place >= a) & (place < b)).view(np.uint64)
        keys = block_key(prints, mask)
        order = np.argsort(keys, kind="stable")
        tables.append((mask, keys[order], order))
    return tables


def near_pairs(asked: np.ndarray, prints: np.ndarray, tables: list, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of `asked`, row of `prints`) within the radius, each once, in bounded portions."""
    for t, (mask, keys, order) in enumerate(tables):
        wanted = block_key(asked, mask)
        first, last = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        ends = np.cumsum(last - first)
        for lo in range(0, int(ends[-1]) if len(ends) else 0, most):
            at = np.arange(lo, min(lo + most, int(ends[-1])))
            row = np.searchsorted(ends, at, "right")
            other = order[at - ends[row] + last[row]]
            apart = asked[row] ^ prints[other]
            fits = np.bitwise_count(apart).sum(1) < len(tables)
            row, other, apart = row[fits], other[fits], apart[fits]
            for earlier, _, _ in tables[:t]:  # which have given the pairs that share their block
                new = (apart & earlier).any(1)
                row, other, apart = row[new], other[new], apart[new]
            yield row, other


def count_near(prints: DataFrame, queries: Column, radius: int = RADIUS, id_col: str = "doc_id",
               print_col: str = "fingerprint", part: int = PART) -> DataFrame:
    """(id, n_near): for each row that `queries` selects, how many other rows lie within the radius.

    Equal fingerprints are one throughout, with their number of rows. Tables of at most about `part`
    asked fingerprints are broadcast at a time, and all fingerprints are looked up in them where they
    are. Rows without a fingerprint take no part; repeated rows count each.
    """
    spark = prints.sparkSession
    rows = prints.select(F.col(id_col).alias("id"), F.col(print_col).alias("print"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("print").isNotNull())
    classes = stored(rows.groupBy("print").agg(F.count("*").alias("n"), F.bool_or("asks").alias("asks")), "fingerprints")
    n_parts = ceil(classes.where("asks").count() / part)
    deal = F.pmod(F.xxhash64("print"), F.lit(max(1, n_parts)))
    found = spark.createDataFrame([], "print binary, near bigint")
    for k in range(n_parts):
        held = [r.print for r in classes.where(F.col("asks") & (deal == k)).select("print").toLocalIterator()]
        sent = spark.sparkContext.broadcast((_unpack(held), block_tables(_unpack(held), radius)))

        def look(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            asked, tables = sent.value
            total = np.zeros(len(asked), np.int64)
            for batch in batches:
                counts = batch.column(1).to_numpy()
                for row, other in near_pairs(_unpack(batch.column(0).to_pylist()), asked, tables):
                    total += np.bincount(other, weights=counts[row], minlength=len(total)).astype(np.int64)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([asked[i].tobytes() for i in at], pa.binary()), pa.array(total[at])],
                                             ["print", "near"])

        counted = classes.select("print", "n").mapInArrow(look, "print binary, near bigint").groupBy("print").agg(F.sum("near").alias("near"))
        found = found.union(stored(counted, "near_fingerprints"))
    return rows.where("asks").join(found, "print").select(F.col("id").alias(id_col), (F.col("near") - 1).alias("n_near"))
