"""Repeatable samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int = 3000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) input rows, without replacement, the same for the same input and seed.

    Each row is ranked by a seeded hash of all its columns (ties broken by the columns
    themselves) and the n smallest are kept. Spark runs this as a per-partition top-n followed
    by one merge, so only n rows per partition ever move. `df.sample` cannot promise an exact
    size, and its rows depend on the partitioning.
    """
    cols = [F.col(c) for c in df.columns]
    ranked = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), *cols))
    return ranked.orderBy(F.col("_h"), *[c.asc_nulls_first() for c in cols]).limit(n).drop("_h")
