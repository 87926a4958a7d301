"""Near-duplicate documents by a MinHash LSH forest.

Every distinct shingle set gets a signature of minimum hashes. The forest holds several orders of the
signatures, each by its own permutation of the places. Sets that stand next to each other in an order
share the longest prefix there is in their region: a few places where texts are unlike, many where
texts are alike, so the depth fits the region. Neighbours whose signatures agree are compared on their
full sets. Confirmed links form groups, and further walks look past a set's own group for others near it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.llm.components import connected_components, join_components
from skypulse.llm.storage import stored
from skypulse.llm.words import SPACED, Words, mix, slices, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 24
PLACES = 64
RUNS = 4

_SET_BITS = 48
_TIMES = mix(np.arange(1, PLACES + 1)) | np.uint64(1)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each row, as sorted 48-bit codes, and the rows' offsets in them.

    A row with fewer words than `size` has its whole sequence as one shingle.
    """
    counts = np.diff(found.first)
    codes = np.zeros(max(0, len(found.hashes) - size + 1), np.uint64)
    for k in range(size):
        codes = mix(codes + np.uint64(k + 1)) + found.hashes[k:len(found.hashes) - size + 1 + k] if len(codes) else codes
    rows = found.rows()
    whole = np.flatnonzero(rows[:len(codes)] == rows[size - 1:][:len(codes)]) if len(codes) else np.zeros(0, int)
    short = np.flatnonzero((counts > 0) & (counts < size))
    lone = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        lone[more] = mix(lone[more] + np.uint64(k + 1)) + found.hashes[found.first[short[more]] + k]
    codes = np.concatenate([codes[whole], mix(lone + counts[short].astype(np.uint64))])
    owner = np.concatenate([rows[whole], short]).astype(np.uint64)
    packed = np.unique((owner << np.uint64(_SET_BITS)) | (mix(codes) >> np.uint64(64 - _SET_BITS)))
    first = np.searchsorted(packed, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(_SET_BITS))
    return packed & np.uint64((1 << _SET_BITS) - 1), first


def signatures(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty row: a 16-byte name of its set, and a byte from each minimum hash."""
    at = first[:-1][np.diff(first) > 0]
    if not len(at):
        return np.zeros((0, 16), np.uint8), np.zeros((0, PLACES), np.uint8)
    spread = mix(codes)
    names = np.stack([np.add.reduceat(spread, at), np.add.reduceat(mix(spread + np.uint64(1)), at)], axis=1)
    least = np.stack([np.minimum.reduceat(spread * t, at) for t in _TIMES], axis=1)
    return names.view(np.uint8), (mix(least) >> np.uint64(56)).astype(np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as one binary value for each row."""
    offsets = (np.arange(len(rows) + 1) * rows.shape[1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _sketch(size: int, with_sets: bool) -> Column:
    kind = "struct<n_shingles:bigint,set_id:binary," + ("codes:binary>" if with_sets else "signature:binary>")

    def sketch(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for i, j in slices(column):
                codes, first = shingles(words(column.slice(i, j - i), SPACED), size)
                counts = np.diff(first)
                names, places = signatures(codes, first)
                at = pa.array(np.cumsum(counts > 0) - 1, mask=counts == 0)
                if with_sets:
                    told = pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(codes)])
                else:
                    told = _binary(places).take(at)
                parts.append(pa.StructArray.from_arrays([pa.array(counts), _binary(names).take(at), told],
                                                        ["n_shingles", "set_id", "codes" if with_sets else "signature"]))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(sketch, kind)


def _least_agreement(similarity: float) -> int:
    """Equal places that a pair of this similarity has, but for one in a million."""
    return int(PLACES * similarity - 4.9 * np.sqrt(PLACES * similarity * (1 - similarity)))


def _walk(rows: DataFrame, least: int, runs: int, across: bool = False) -> DataFrame:
    """Pairs of near rows from different groups, found by going along each sorted order.

    Rows of one group that follow each other are a run. Each row meets the last row of each of the `runs`
    runs before its own. With the pairs come the rows at both ends of a partition. `across`: only pairs
    from different partitions, of rows that an earlier call gave.
    """
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, held, starts = TaskContext.get().partitionId(), None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            old = 0 if held is None else len(held)
            names, groups = table["set_id"].to_numpy(), table["component"].to_numpy()
            trees, parts = table["tree"].to_numpy(), table["part"].to_numpy()
            keys = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint8).reshape(-1, PLACES)
            last = np.flatnonzero(np.append((groups[1:] != groups[:-1]) | (trees[1:] != trees[:-1]), True))
            run = np.searchsorted(last, np.arange(len(keys)))
            for k in range(1, runs + 1):
                b = np.flatnonzero(run >= k)
                b = b[b >= old]
                a = last[run[b] - k]
                near = (trees[a] == trees[b]) & (groups[a] != groups[b]) & (not across or parts[a] != parts[b])
                a, b = a[near], b[near]
                near = (keys[a] == keys[b]).sum(1) >= least
                a, b = a[near], b[near]
                a, b = np.where(names[a] < names[b], a, b), np.where(names[a] < names[b], b, a)
                yield made(names[a], names[b], groups[a], groups[b], (keys[a] == keys[b]).sum(1))
            starts = table.slice(0, runs) if starts is None or len(starts) < runs else starts
            held = table.take(last[-runs - 1:])
        if held is not None and not across:
            for rows in (starts, held):
                nothing = [pa.nulls(len(rows), pa.binary())] * 4 + [pa.nulls(len(rows), pa.int32())]
                yield pa.RecordBatch.from_arrays([*nothing, *(rows[c].combine_chunks() for c in ("tree", "key", "set_id", "component")),
                                                  pa.array(np.full(len(rows), part), pa.int32())], names=fields)

    fields = ["a", "b", "a_group", "b_group", "agree", "tree", "key", "set_id", "component", "part"]

    def made(a, b, a_group, b_group, agree) -> pa.RecordBatch:
        n = len(a)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(x, pa.binary()) for x in (a, b, a_group, b_group)), pa.array(agree, pa.int32()), pa.nulls(n, pa.int32()),
             *[pa.nulls(n, pa.binary())] * 3, pa.nulls(n, pa.int32())], names=fields)

    return rows.select("tree", "key", "set_id", "component", "part").mapInArrow(
        pair, "a binary, b binary, a_group binary, b_group binary, agree int, tree int, key binary, set_id binary, component binary, part int")


def forest_candidates(sets: DataFrame, similarity: float, runs: int = 1, trees: int = TREES) -> DataFrame:
    """Pairs (a, b, a_group, b_group, agree) of sets that come near each other in an order and agree on most places.

    `sets` has set_id, signature and component, the group so far. Pairs within a group are left out, and
    groups are looked past: each set meets those around its group's part of the order.
    """
    orders = [np.random.default_rng(k).permutation(PLACES) for k in range(trees)]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, PLACES)
            for k, order in enumerate(orders):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), k), pa.int32()), _binary(places[:, order]), batch.column(0), batch.column(1)],
                                                 ["tree", "key", "set_id", "component"])

    order = ["tree", "key", "set_id"]
    planted = sets.select("set_id", "component", "signature").mapInArrow(plant, "tree int, key binary, set_id binary, component binary")
    least = _least_agreement(similarity)
    found = stored(_walk(planted.withColumn("part", F.lit(0)).repartitionByRange(*order).sortWithinPartitions(*order), least, runs), "neighbours")
    # The few rows at the ends of partitions meet those of the next partition here.
    ends = found.where(F.col("a").isNull()).select("tree", "key", "set_id", "component", "part").distinct()
    across = _walk(ends.repartition("tree").sortWithinPartitions(*order), least, runs, across=True)
    pairs = ["a", "b", "a_group", "b_group", "agree"]
    return found.where(F.col("a").isNotNull()).select(pairs).union(across.select(pairs)).groupBy(pairs[:4]).agg(F.max("agree").alias("agree"))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of `pairs` whose full sets have at least this percentage of their union in common."""
    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            same = int((both[1:] == both[:-1]).sum())
            out.append(100 * same >= percent * (len(both) - same))
        return pa.array(out, pa.bool_())

    left, right = (sets.select(F.col("set_id").alias(k), F.col("codes").alias(f"{k}_codes"), F.col("n_shingles").alias(f"{k}_n")) for k in "ab")
    met = pairs.join(left, "a").join(right, "b")
    fits = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    return met.where(fits).where(alike("a_codes", "b_codes")).select(pairs.columns)


def group_near_dups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """(id, n_shingles, component_id) of each row: the smallest id that near-duplicate links reach.

    Words are runs without ASCII white space, A-Z lowered; a text's set holds its distinct shingles of
    `shingle_words` words. Two texts are linked if their sets have at least `similarity` of their union
    in common. Equal sets count as one throughout, however many rows share them.

    The first walk through the forest links each set with the neighbours most like it. Further walks know
    the groups and look for links between them, until there are none.

    Null and empty texts have no shingles, link with nothing and form their own component, as does a
    null id. Repeated rows each get a row. Columns other than the two named are not read.
    """
    percent = round(100 * similarity)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sketched = stored(source.select("id", _sketch(shingle_words, False)("text").alias("s")).select("id", "s.*"), "sketches")
    sets = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    pairs = stored(forest_candidates(sets.withColumn("component", F.col("set_id")), similarity, 1, trees), "candidates")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "id", "signature"), "set_id")
    wanted = stored(wanted, "near_sets")
    texts = source.join(wanted.select("set_id", "id"), "id").select("set_id", _sketch(shingle_words, True)("text").alias("s"))
    full = stored(texts.where("set_id = s.set_id").select("set_id", "s.codes", "s.n_shingles").dropDuplicates(["set_id"]), "sets")

    ends = pairs.select("a", "b", "agree", F.explode(F.array("a", "b")).alias("node"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("agree"), "a", "b"))
    tried = ends.withColumn("rank", rank).where("rank <= 2").select("a", "b").distinct()
    groups = connected_components(stored(_confirm(tried, full, percent), "links"))
    while True:
        known = wanted.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "set_id", "signature", F.coalesce("component", "set_id").alias("component"))
        between = stored(forest_candidates(known, similarity, RUNS, trees).join(tried, ["a", "b"], "left_anti"), "candidates")
        links = stored(_confirm(between.select("a", "b", "a_group", "b_group"), full, percent), "links")
        if links.isEmpty():
            break
        groups = join_components(groups, links.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")))
        tried = tried.union(between.select("a", "b"))

    # Name each group by its smallest id; a set without links is its own group.
    named = sets.select("set_id", "id").join(groups.withColumnRenamed("node", "set_id"), "set_id")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = named.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    alone = sets.join(of_set, "set_id", "left").select("set_id", F.coalesce("component_id", "id").alias("component_id"))
    return sketched.select("id", "n_shingles", "set_id").join(alone, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
