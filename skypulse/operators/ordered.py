"""Row-ordered work per key that stays parallel when one key holds much of the data.

A `Window.partitionBy(key)` puts every row of a key in one task. A city that holds a third
of the feed would then run in a single task. Instead, the table is cut into chunks along its
order, and every chunk is handed the last `n - 1` rows before it (its halo), so a
trailing frame of `n` rows can be computed with `Window.partitionBy(key, chunk)`.
Positions within a key come from per-chunk counts and a prefix sum over the small chunk
table. Results do not depend on the chunks; they only set the size of a task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.session import materialize

CHUNK = "_chunk"
HALO = "_halo"


@dataclass(frozen=True)
class OrderKey:
    """One sort column and its null placement for ascending order."""

    name: str
    nulls_first: bool = True

    def asc(self) -> Column:
        c = F.col(self.name)
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def desc(self) -> Column:
        c = F.col(self.name)
        return c.desc_nulls_last() if self.nulls_first else c.desc_nulls_first()


def order_keys(names, nulls_first: bool = True) -> list[OrderKey]:
    return [n if isinstance(n, OrderKey) else OrderKey(n, nulls_first) for n in names]


def with_chunks(df: DataFrame, keys, order, target_rows: int = 100_000) -> DataFrame:
    """Add `_chunk`: the table cut along (keys, order) into pieces of about `target_rows` rows.

    Spark samples the borders from the full sort key, so neither a lone early time nor many missing or
    equal ones make a large piece; only rows equal in the whole order stay together. The pieces are
    stored, as each use would otherwise draw its own borders. A table of one piece stays as it is.
    """
    pieces = -(-df.count() // target_rows)
    if pieces <= 1:
        return df.withColumn(CHUNK, F.lit(0))
    columns = [F.col(k) for k in keys] + [o.asc() for o in order_keys(order)]
    return materialize(df.repartitionByRange(pieces, *columns).withColumn(CHUNK, F.spark_partition_id()))


def _key_match(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_halo(df: DataFrame, keys, order, bucket: Column, n: int) -> DataFrame:
    """Rows plus, for every (key, chunk), copies of the `n - 1` rows that precede the chunk.

    Adds `_chunk` (the chunk a row is evaluated in) and `_halo` (true on the copies). A trailing
    window of up to `n` rows over `partitionBy(*keys, "_chunk")` then sees the same rows as one
    over the whole key; drop `_halo` rows afterwards. `bucket` must not decrease along `order`.
    """
    keys = list(keys)
    order = order_keys(order)
    data = df.withColumn(CHUNK, bucket)
    if n <= 1:
        return data.withColumn(HALO, F.lit(False))
    reverse = [o.desc() for o in order]
    # The last n-1 rows of every chunk; the filter on row_number lets Spark limit each group
    # before the shuffle.
    tails = (
        data.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(*reverse)))
        .filter(F.col("_r") <= n - 1)
        .drop("_r")
    )
    # Every chunk holds at least one row, so the n-1 chunks before a chunk cover its halo. The
    # chunk list comes from a narrow scan of the keys and times, aggregated before the shuffle.
    chunks = data.select(*keys, CHUNK).distinct()
    prev = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc()).rowsBetween(-(n - 1), -1)
    sources = (
        chunks.withColumn("_prev", F.collect_list(CHUNK).over(prev))
        .select(*keys, F.col(CHUNK).alias("_target"), F.explode("_prev").alias("_src"))
    )
    src = tails.withColumnRenamed(CHUNK, "_src")
    # Keys may be null (a null city is a group of its own), so they match null-safely.
    joined = src.join(sources, _key_match(src, sources, keys) & (src["_src"] == sources["_src"])).select(
        *[src[c] for c in src.columns], sources["_target"])
    halo = (
        joined.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_target").orderBy(*reverse)))
        .filter(F.col("_r") <= n - 1)
        .drop("_r", "_src")
        .withColumnRenamed("_target", CHUNK)
        .withColumn(HALO, F.lit(True))
    )
    return data.withColumn(HALO, F.lit(False)).unionByName(halo.select(*data.columns, HALO))


def trailing_window(keys, order, n: int) -> Window:
    """The frame of the current row and the n-1 before it, inside one chunk of `with_halo`."""
    return Window.partitionBy(*keys, CHUNK).orderBy(*[o.asc() for o in order_keys(order)]).rowsBetween(-(n - 1), 0)


def with_positions(df: DataFrame, keys, order, bucket: Column, name: str = "position") -> DataFrame:
    """Number rows 1..m within each key along `order`, without a task per key.

    Rows are numbered inside (key, chunk); each chunk then adds the count of all earlier chunks
    of its key, from a running sum over the per-chunk counts.
    """
    keys = list(keys)
    order = order_keys(order)
    data = df.withColumn(CHUNK, bucket)
    counts = data.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inner = Window.partitionBy(*keys, CHUNK).orderBy(*[o.asc() for o in order])
    numbered = data.withColumn("_rn", F.row_number().over(inner))
    # Null keys and null chunks (rows without a time) must meet their offsets too.
    cond = _key_match(numbered, offsets, keys + [CHUNK])
    joined = numbered.join(offsets, cond).select(*[numbered[c] for c in numbered.columns], offsets["_offset"])
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_offset", "_rn")


def with_running_sums(df: DataFrame, keys, order, sums: dict[str, str], target_rows: int = 100_000) -> DataFrame:
    """Add, for each (new name, column) of `sums`, the column's sum over the key's rows up to this one.

    Sums run within chunks; each chunk then adds what the key's earlier chunks hold.
    """
    keys, order = list(keys), order_keys(order)
    data = with_chunks(df, keys, order, target_rows)
    totals = data.groupBy(*keys, CHUNK).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy(F.col(CHUNK).asc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, CHUNK, *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    upto = Window.partitionBy(*keys, CHUNK).orderBy(*[o.asc() for o in order]).rowsBetween(Window.unboundedPreceding, 0)
    running = data.select("*", *[F.sum(c).over(upto).alias(name) for name, c in sums.items()])
    joined = running.join(totals, _key_match(running, totals, [*keys, CHUNK]))
    return joined.select(*[running[c] for c in df.columns], *[(running[name] + totals[f"_{name}"]).alias(name) for name in sums])


def sort_by_time(df: DataFrame, ts: str, key: str | None = None) -> DataFrame:
    """Rows ordered by time, or by key and then time; missing times last.

    A global sort range-partitions the data, so it is meant for writing ordered output; the
    windowed operators here carry their own ordering and never need it.
    """
    order = ([F.col(key).asc_nulls_last()] if key else []) + [F.col(ts).asc_nulls_last()]
    return df.orderBy(*order)
