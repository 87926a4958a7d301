"""Hard negatives for contrastive training: rows of another label that score nearly as high as the positives.

Rows lie in blocks of similar length. A block keeps a sorted list of values for each coordinate of its
vectors, taken at length one. From the score that a row must reach and the block's greatest length follows
the least cosine; from it, for each of an anchor's largest coordinates, the range of values that a row can
have. Only rows in all these ranges are scored. As better rows are found, the score to reach rises. A block
whose rows are all too short is passed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.llm.storage import stored

PART = 20_000
BLOCK_ROWS = 2048
GROUP = 512
FOCUS = 3


class Block:
    """Vectors of similar length, with their ids, labels and sorted coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.sqrt((vectors**2).sum(1))
        self.longest = lengths.max()
        self.unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def scores(self, asked: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Inner products of anchors with all rows; -inf where one can't reach the anchor's `least` score."""
        out = np.full((len(asked), len(self.ids)), -np.inf)
        lengths = np.sqrt((asked**2).sum(1))
        reach = lengths * self.longest
        cosine = np.where(least > 0, least / np.where(reach > 0, reach, 1), -1)
        unit = asked / np.where(lengths > 0, lengths, 1)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        # Rows at this angle or less from the anchor differ from it by no more in their angle to an axis.
        angle = np.arccos(np.clip(cosine, -1, 1)) + 1e-6
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle[:, None])) - 1e-9
        high = np.cos(np.maximum(0, own - angle[:, None])) + 1e-9
        first, last = np.zeros(focus.shape, int), np.zeros(focus.shape, int)
        for axis in np.unique(focus):
            at = focus == axis
            first[at] = np.searchsorted(self.sorted[:, axis], low[at], "left")
            last[at] = np.searchsorted(self.sorted[:, axis], high[at], "right")
        sizes, possible = last - first, cosine <= 1 + 1e-9
        whole = possible & (2 * sizes.min(1) > len(self.ids))  # ranges that leave out little
        out[whole] = asked[whole] @ self.vectors.T
        for a in np.flatnonzero(possible & ~whole):
            k = int(sizes[a].argmin())
            rows = self.order[first[a, k]:last[a, k], focus[a, k]]
            for axis, lo, hi in zip(focus[a], low[a], high[a]):
                values = self.unit[rows, axis]
                rows = rows[(values >= lo) & (values <= hi)]
            out[a, rows] = self.vectors[rows] @ asked[a]
        return out


class Best:
    """For each target the `k` best (score, id) so far, and the score that a further one must reach."""

    def __init__(self, n: int, k: int) -> None:
        self.k, self.floor = k, np.full(n, -np.inf)
        self.target, self.ids, self.scores = np.zeros(0, int), np.zeros(0, int), np.zeros(0)

    def add(self, target: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        target, ids, scores = (np.concatenate(x) for x in ((self.target, target), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, target))
        target = target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        kept = place < self.k
        self.target, self.ids, self.scores = target[kept], ids[order][kept], scores[order][kept]
        full = place[kept] == self.k - 1
        self.floor[self.target[full]] = self.scores[full]


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Block]:
    for batch in batches:
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors = batch.column(2).flatten().to_numpy().reshape(-1, size)
        for i in range(0, len(ids), BLOCK_ROWS):
            yield Block(*(x[i:i + BLOCK_ROWS] for x in (ids, labels, vectors)))


def best_in_ranges(rows: DataFrame, size: int, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], low: np.ndarray, high: np.ndarray,
                   same_label: bool, k: int) -> DataFrame:
    """(anchor, range, rank, id, score): for each anchor and score range, the k best rows, ties by id.

    `anchors` are ids, labels and vectors; `low` and `high` have a row for each anchor and a column for each
    range. Rows have the anchor's label or, without `same_label`, another. Each task returns at most k rows
    for a range.
    """
    sent = rows.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, labels, vectors, low, high = sent.value
        n_ranges = low.shape[1]
        groups = [slice(i, i + GROUP) for i in range(0, len(names), GROUP)]
        best = [Best(len(names[g]) * n_ranges, k) for g in groups]
        for block in _blocks(batches, size):
            for g, found in zip(groups, best):
                least = np.maximum(found.floor.reshape(-1, n_ranges), low[g])
                scores = block.scores(vectors[g], np.where(low[g] <= high[g], least, np.inf).min(1))
                scores[((labels[g][:, None] == block.labels) != same_label) | (names[g][:, None] == block.ids)] = -np.inf
                for r in range(n_ranges):
                    fits = np.where(scores <= high[g][:, r, None], scores, -np.inf)
                    bar = least[:, r, None]
                    if len(block.ids) > k:
                        bar = np.maximum(bar, np.partition(fits, -k, axis=1)[:, -k, None])
                    a, row = np.nonzero((fits >= bar) & (fits > -np.inf))
                    if len(a):
                        found.add(a * n_ranges + r, block.ids[row], fits[a, row])
        for g, found in zip(groups, best):
            yield pa.RecordBatch.from_arrays([pa.array(found.target // n_ranges + g.start), pa.array(found.target % n_ranges), pa.array(found.ids),
                                              pa.array(found.scores)], ["anchor", "range", "id", "score"])

    found = rows.select("id", "label", "v").mapInArrow(look, "anchor bigint, range bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", part: int = PART) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), by inner product.

    An anchor's positives are the `positives` other rows of its label with the highest scores. For each, the
    negatives are the best `negatives` rows of other labels that score from `low` to `high` percent of what
    the positive scores. Ties go to the smaller id. All rows are searched; the result is exact.

    Anchors are dealt into parts of about `part`, whose vectors are broadcast. Rows with a null id, label or
    vector, with null or non-finite components, or with vectors of another length than most take no part.
    Repeated rows are candidates each, but a repeated anchor counts once. A row with the anchor's own id is
    no candidate.
    """
    spark = vectors.sparkSession
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"), vector.alias("v"),
                          F.coalesce(anchors, F.lit(False)).alias("asks"), F.col(label_col).isNotNull().alias("labelled"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("labelled") & F.col("v").isNotNull() & finite)
    sizes = rows.groupBy(F.size("v").alias("size")).count().collect()
    empty = spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double")
    size = max(sizes, key=lambda r: (r["count"], -r["size"]))["size"] if sizes else 0
    if not size:
        return empty
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    rows = stored(rows.where(F.size("v") == size).sortWithinPartitions(F.desc(length)), "vectors_by_length")
    asked = rows.where("asks").select("id", "label", "v").distinct()
    n_parts = ceil(asked.count() / part)
    deal, results = F.pmod(F.xxhash64("id", "v"), F.lit(max(1, n_parts))), [empty]
    for p in range(n_parts):
        some = asked.where(deal == p).collect()
        if not some:
            continue
        held = np.array([r.id for r in some]), np.array([r.label for r in some]), np.array([r.v for r in some], np.float64)
        wide = np.full((len(some), 1), np.inf)
        near = best_in_ranges(rows, size, held, -wide, wide, True, positives).select("anchor", "rank", "id", "score").collect()
        scores, ids = np.full((len(some), positives), np.nan), np.zeros((len(some), positives), int)
        for r in near:
            scores[r.anchor, r["rank"] - 1], ids[r.anchor, r["rank"] - 1] = r.score, r.id
        none = np.isnan(scores)
        found = best_in_ranges(rows, size, held, np.where(none, np.inf, low * scores / 100), np.where(none, -np.inf, high * scores / 100), False, negatives)
        pairs = [(a, k, int(held[0][a]), int(ids[a, k]), float(scores[a, k])) for a, k in np.argwhere(~none).tolist()]
        pairs = spark.createDataFrame(pairs, "anchor bigint, range bigint, anchor_id bigint, positive_id bigint, positive_score double")
        results.append(stored(found.join(F.broadcast(pairs), ["anchor", "range"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard_negatives"))
    whole = results[0]
    for result in results[1:]:
        whole = whole.union(result)
    return whole
