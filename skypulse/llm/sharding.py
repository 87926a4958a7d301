"""Placement of rows on shards by a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a table whose size is a prime. The shards
take turns, each claiming its most preferred free slot, until the table is full. Every shard so gets
an equal part, and when a shard comes or goes, few of the other slots change hands. A row is placed
by one look at the table: constant time, whatever the number of shards.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard, by its position in `shards`, that holds each slot. `size` is a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and there must be at least one")
    if size <= len(shards) or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be a prime above the number of shards")
    # A start and a step give a permutation of all slots, because the size is a prime.
    at = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while True:
        for k in range(len(shards)):
            while table[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % size
            table[at[k]] = k
            free -= 1
            if not free:
                return table


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a key; equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place_on_shards(rows: DataFrame, key_col: str, shards: list[str], size: int = TABLE_SIZE, into: str = "shard") -> DataFrame:
    """Add columns `slot` and `into`, the name of each row's shard.

    The table, of `size` entries however many rows there are, is sent to every task; rows stay where
    they are. Columns of the same names are replaced. Rows with equal keys share a shard; a null key
    has a slot like any other.
    """
    spark = rows.sparkSession
    text = ",".join(shards[k] for k in fill_table(shards, size)) if not any("," in s for s in shards) else None
    if text is None:
        raise ValueError("names of shards hold no commas")
    table = spark.range(1).select(F.posexplode(F.split(F.lit(text), ",")).alias("slot", into))
    kept = rows.drop("slot", into) if key_col not in ("slot", into) else rows.withColumnRenamed(key_col, f"{key_col}_key").drop("slot", into)
    key = key_col if key_col in kept.columns else f"{key_col}_key"
    return kept.withColumn("slot", slot_of(F.col(key), size)).join(F.broadcast(table), "slot").select(*kept.columns, "slot", into)
