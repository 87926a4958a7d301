"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is grown on a bounded sample; then every vector goes down to its leaf. A search walks the tree
best bin first: a priority queue holds the branches seen so far, nearest first, and leaves are visited
in the order in which they come up. How many, is calibrated: exact neighbours of some vectors show after
how many visits the wanted share of them has been met.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.llm.storage import stored

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 400
MOST_LEAVES = 1 << 14
CALIBRATION = 128
RECALL = 0.96
BLOCK_ROWS = 1024


@dataclass
class Tree:
    """Nodes by number, the root first. Inner nodes list their children; leaves have none."""

    centres: np.ndarray  # with one more place, which makes inner products into distances
    children: list[list[int]]
    longest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors of one length: their distance to (query, 0) falls as the inner product grows."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: from the root always on to the nearest child."""
        lifted, at = self.lift(vectors), np.zeros(len(vectors), np.int64)
        for node, children in enumerate(self.children):  # parents come before their children
            here = np.flatnonzero(at == node)
            if children and len(here):
                at[here] = np.array(children)[_nearest(lifted[here], self.centres[children])]
        return at

    def visits(self, queries: np.ndarray, most: int) -> np.ndarray:
        """The first `most` leaves, best bin first, for each query."""
        flat = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)
        far = (self.centres**2).sum(1) - 2 * flat @ self.centres.T
        out = np.full((len(queries), most), -1)
        for row, distance in enumerate(far.tolist()):
            queue, n = [(0.0, 0)], 0
            while queue and n < most:
                _, node = heapq.heappop(queue)
                if self.children[node]:
                    for child in self.children[node]:
                        heapq.heappush(queue, (distance[child], child))
                else:
                    out[row, n] = node
                    n += 1
        return out


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * points @ centres.T, axis=1)


def grow_tree(sample: np.ndarray, longest: float, leaf_rows: float, seed: int = 5) -> Tree:
    """Split the sample by k-means again and again, until parts have at most `leaf_rows` rows."""
    rng = np.random.default_rng(seed)
    tree = Tree(np.zeros((1, sample.shape[1] + 1)), [[]], longest)
    lifted, centres = tree.lift(sample), [tree.centres[0]]
    todo = [(0, np.arange(len(sample)))]
    while todo:
        node, rows = todo.pop()
        points = lifted[rows]
        if len(rows) <= leaf_rows:
            continue
        means = points[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(8):
            part = _nearest(points, means)
            means = np.stack([points[part == k].mean(0) if (part == k).any() else means[k] for k in range(len(means))])
        part = _nearest(points, means)
        used = np.unique(part)
        if len(used) < 2:  # equal vectors
            continue
        for k in used:
            tree.children[node].append(len(centres))
            tree.children.append([])
            todo.append((len(centres), rows[part == k]))
            centres.append(means[k])
    tree.centres = np.stack(centres)
    return tree


def usable(vector: Column) -> Column:
    """Not null, not zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unpack(raw: list[bytes], size: int) -> np.ndarray:
    return np.frombuffer(b"".join(raw), np.float64).reshape(-1, size)


def _best(queries: np.ndarray, names: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """For each query the k best rows other than itself: name, ids, scores; ties go to smaller ids."""
    rough = queries @ vectors.T
    rough[names[:, None] == ids[None]] = -np.inf
    for row, name in enumerate(names):
        scores = rough[row]
        kept = np.flatnonzero(scores > -np.inf)
        if len(kept) > k:
            cut = np.partition(scores, len(scores) - k)[len(scores) - k]
            kept = np.flatnonzero(scores >= cut - 1e-9 * max(1.0, abs(cut)))
        exact = (vectors[kept] * queries[row]).sum(1)  # the same sum wherever a vector stands
        order = np.lexsort((ids[kept], -exact))[:k]
        yield name, ids[kept[order]], exact[order]


def _merged(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Join the blocks of vectors that follow each other for the same block of queries, up to a bounded size."""
    held, size = [], 0
    for row in rows:
        if held and (row[0] != held[0][0] or size > 64 * BLOCK_ROWS):
            yield held[0][0], held[0][1], b"".join(r[2] for r in held), b"".join(r[3] for r in held)
            held, size = [], 0
        held.append(row)
        size += len(row[2])
    if held:
        yield held[0][0], held[0][1], b"".join(r[2] for r in held), b"".join(r[3] for r in held)


def search(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           recall: float = RECALL) -> DataFrame:
    """(query_id, rank, id, score): for each row that `queries` selects, the k rows of largest inner product.

    The query's own row is no candidate; a query has fewer rows if there are fewer candidates. Equal scores
    rank by id. Unusable vectors, null ids, and vectors of another length than most take no part. Rows that
    repeat an id and vector are candidates each.
    """
    spark = vectors.sparkSession
    sc = spark.sparkContext
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()
    empty = spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    if not sizes:
        return empty
    size, n_rows, longest = max(sizes, key=lambda r: (r.n, -r["size"]))
    rows = rows.where(F.size("v") == size)

    some = rows.select("id", "v", F.xxhash64("id").alias("order")).where(F.col("order") / 2.0**64 + 0.5 <= min(1.0, 1.5 * SAMPLE / n_rows))
    sample = np.array([r.v for r in some.orderBy("order").limit(SAMPLE).select("v").toLocalIterator()], np.float64).reshape(-1, size)
    n_leaves = min(MOST_LEAVES, max(1, n_rows / LEAF_ROWS))
    tree = sc.broadcast(grow_tree(sample, longest, max(1.0, len(sample) / n_leaves)))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            points = batch.column(1).flatten().to_numpy().reshape(-1, size)
            leaf = tree.value.leaves(points)
            order = np.argsort(leaf, kind="stable")
            cuts = np.flatnonzero(np.diff(leaf[order])) + 1
            for part in np.split(order, cuts) if len(order) else []:
                for i in range(0, len(part), BLOCK_ROWS):
                    at = part[i:i + BLOCK_ROWS]
                    yield pa.RecordBatch.from_arrays([pa.array(leaf[at[:1]]), pa.array([ids[at].tobytes()]), pa.array([points[at].tobytes()])],
                                                     ["leaf", "ids", "points"])

    blocks = stored(rows.select("id", "v").mapInArrow(settle, "leaf bigint, ids binary, points binary"), "vector_blocks")

    # Exact neighbours of a few vectors show how many leaves a search must visit.
    asked = rows.where("asks").select("id", "v", F.xxhash64("id").alias("order")).orderBy("order").limit(CALIBRATION).collect()
    if not asked:
        return empty
    known = sc.broadcast((np.array([r.id for r in asked]), np.array([r.v for r in asked], np.float64)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, points = known.value
        for batch in batches:
            for leaf, ids, raw in zip(*(c.to_pylist() for c in batch.columns)):
                yield _found(leaf, _best(points, names, np.frombuffer(ids, np.int64), _unpack([raw], size), k))

    def _found(leaf: int, best: Iterator[tuple]) -> pa.RecordBatch:
        best = list(best)
        names = np.repeat([b[0] for b in best], [len(b[1]) for b in best]).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[2] for b in best])),
                                           pa.array(np.full(len(names), leaf))], ["query_id", "id", "score", "leaf"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found_type = "query_id bigint, id bigint, score double, leaf bigint"
    exact = blocks.mapInArrow(compare, found_type).withColumn("rank", rank).where(F.col("rank") <= k).collect()
    all_leaves = sum(not c for c in tree.value.children)
    place = {name: {leaf: i for i, leaf in enumerate(row)} for name, row in zip(known.value[0].tolist(), tree.value.visits(known.value[1], all_leaves).tolist())}
    needed = np.sort([place[r.query_id][r.leaf] + 1 for r in exact])
    n_visits = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            points = batch.column(1).flatten().to_numpy().reshape(-1, size)
            leaves = tree.value.visits(points, n_visits)
            for leaf in np.unique(leaves[leaves >= 0]):
                at = np.flatnonzero((leaves == leaf).any(1))
                for i in range(0, len(at), BLOCK_ROWS):
                    part = at[i:i + BLOCK_ROWS]
                    yield pa.RecordBatch.from_arrays([pa.array([leaf]), pa.array([ids[part].tobytes()]), pa.array([points[part].tobytes()])],
                                                     ["leaf", "names", "asked"])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple] = {}

        def told() -> pa.RecordBatch:
            out = _found(0, ((name, *b) for name, b in best.items()))
            best.clear()
            return out

        for batch in batches:
            for names, asked, ids, points in _merged(zip(*(c.to_pylist() for c in batch.columns))):
                for name, i, s in _best(_unpack([asked], size), np.frombuffer(names, np.int64), np.frombuffer(ids, np.int64), _unpack([points], size), k):
                    if name in best:
                        i, s = np.concatenate([best[name][0], i]), np.concatenate([best[name][1], s])
                        order = np.lexsort((i, -s))[:k]
                        i, s = i[order], s[order]
                    best[name] = i, s
                if len(best) > 50_000:
                    yield told()
        if best:
            yield told()

    visits = rows.where("asks").select("id", "v").mapInArrow(walk, "leaf bigint, names binary, asked binary")
    met = visits.join(blocks, "leaf").select("names", "asked", "ids", "points").mapInArrow(look, found_type)
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
