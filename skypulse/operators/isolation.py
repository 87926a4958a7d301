"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting needs only `trees x sample` rows: a pool of that many rows is drawn by a seeded hash
rank (a distributed top-k, so only the pool moves), each tree then ranks the pool by its own
seeded hash and keeps `sample` rows, and the trees are grown in parallel, one group per tree.
The forest is a small node table (at most trees x (2 x sample - 1) rows). Scoring broadcasts
it and walks all trees for whole Arrow batches with NumPy; the outlier cut-off is a
percentile of the scores computed by Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from skypulse.functions import is_present
from skypulse.session import materialize

EULER = 0.5772156649

NODE_SCHEMA = StructType([
    StructField("tree", IntegerType()), StructField("node", IntegerType()), StructField("feature", IntegerType()),
    StructField("threshold", DoubleType()), StructField("left", IntegerType()), StructField("right", IntegerType()),
    StructField("size", IntegerType()), StructField("depth", IntegerType()),
])


def average_path(n) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    nodes = []

    def build(idx, depth):
        node_id = len(nodes)
        nodes.append(None)
        sub = x[idx]
        if depth >= limit or len(idx) <= 1:
            nodes[node_id] = (node_id, -1, float("nan"), -1, -1, len(idx), depth)
            return node_id
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            nodes[node_id] = (node_id, -1, float("nan"), -1, -1, len(idx), depth)
            return node_id
        f = int(rng.integers(x.shape[1]))
        if hi[f] <= lo[f]:
            f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (node_id, f, thr, left, right, len(idx), depth)
        return node_id

    build(np.arange(len(x)), 0)
    return nodes


def fit(df: DataFrame, cols, trees: int = 100, sample: int = 256, seed: int = 42) -> DataFrame:
    """Fit on the rows of `df` where every column in `cols` is present; returns the node table."""
    cols = list(cols)
    complete = _complete(df, cols)
    feats = complete.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(cols)])
    xcols = [f"x{i}" for i in range(len(cols))]
    rank = F.xxhash64(F.lit(seed), *xcols)
    pool = feats.withColumn("_h", rank).orderBy("_h", *xcols).limit(trees * sample)
    pool = pool.withColumn("_pid", F.monotonically_increasing_id())
    # Every tree ranks the whole pool (trees x pool rows at most, whatever the table size).
    per_tree = pool.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    ranked = per_tree.withColumn("_r", F.row_number().over(
        Window.partitionBy("tree").orderBy(F.xxhash64(F.lit(seed), "tree", "_h", "_pid"), "_pid")))
    chosen = ranked.filter(F.col("_r") <= sample).select("tree", *xcols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf[xcols].to_numpy(dtype=np.float64)
        limit = int(math.ceil(math.log2(max(len(x), 2))))
        nodes = _grow(x, np.random.default_rng(seed * 100_003 + t), limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", t)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int32", "depth": "int32"})

    return chosen.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = None
    for c in cols:
        cond = is_present(c) if cond is None else cond & is_present(c)
    return df.filter(cond)


def _forest_arrays(nodes: pd.DataFrame):
    trees = sorted(nodes["tree"].unique())
    width = int(nodes["node"].max()) + 1
    shape = (len(trees), width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    size = np.zeros(shape)
    depth = np.zeros(shape)
    pos = {t: i for i, t in enumerate(trees)}
    ti = nodes["tree"].map(pos).to_numpy()
    ni = nodes["node"].to_numpy()
    feature[ti, ni] = nodes["feature"].to_numpy()
    threshold[ti, ni] = nodes["threshold"].fillna(0.0).to_numpy()
    left[ti, ni] = nodes["left"].to_numpy()
    right[ti, ni] = nodes["right"].to_numpy()
    size[ti, ni] = nodes["size"].to_numpy()
    depth[ti, ni] = nodes["depth"].to_numpy()
    root_sizes = nodes[nodes["node"] == 0]["size"].to_numpy()
    return feature, threshold, left, right, size, depth, float(np.max(root_sizes))


def path_scores(x: np.ndarray, arrays) -> np.ndarray:
    """Anomaly score 2^(-mean path length / c(s)) of each row of x under the forest."""
    feature, threshold, left, right, size, depth, s = arrays
    n = len(x)
    total = np.zeros(n)
    rows = np.arange(n)
    for t in range(feature.shape[0]):
        idx = np.zeros(n, dtype=np.int64)
        while True:
            f = feature[t, idx]
            inner = f >= 0
            if not inner.any():
                break
            fi = np.where(inner, f, 0)
            go_left = x[rows, fi] < threshold[t, idx]
            nxt = np.where(go_left, left[t, idx], right[t, idx])
            idx = np.where(inner, nxt, idx)
        total += depth[t, idx] + average_path(size[t, idx])
    mean_path = total / feature.shape[0]
    return np.power(2.0, -mean_path / average_path(np.array([s]))[0])


def score(df: DataFrame, nodes: DataFrame, cols, out: str = "score") -> DataFrame:
    """Add the anomaly score for rows with every column present (null otherwise)."""
    spark = df.sparkSession
    arrays = _forest_arrays(nodes.toPandas())
    bc = spark.sparkContext.broadcast(arrays)
    cols = list(cols)
    out_schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType(), True)])

    def run(batches):
        forest = bc.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            ok = ~np.isnan(x).any(axis=1)
            res = np.full(len(pdf), np.nan)
            if ok.any():
                res[ok] = path_scores(x[ok], forest)
            pdf[out] = res
            pdf.loc[~ok, out] = None
            yield pdf

    return df.mapInPandas(run, out_schema)


def label_outliers(df: DataFrame, nodes: DataFrame, cols, contamination: float = 0.02,
                   accuracy: int = 1_000_000) -> DataFrame:
    """anomaly = -1 for complete rows scoring strictly above the (1 - contamination) quantile of
    complete rows' scores, +1 for the other complete rows, null for incomplete rows.

    The quantile comes from Spark's mergeable percentile sketch with a rank error of at most
    rows / accuracy, so no task ever holds all scores.
    """
    # Scores are written once to the shared folder: the cut-off and the labels both read them.
    scored = materialize(score(df, nodes, cols, "_score"))
    cutoff = scored.select(F.percentile_approx("_score", 1.0 - contamination, accuracy)).scalar()
    label = F.when(F.col("_score").isNull(), F.lit(None)).when(F.col("_score") > cutoff, F.lit(-1)).otherwise(F.lit(1))
    return scored.withColumn("anomaly", label.cast("int")).drop("_score")
