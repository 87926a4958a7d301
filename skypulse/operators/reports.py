"""Report building blocks over keyed tables: top-k, shares, histograms, grids and box plots.

All are single aggregations or a top-k over an aggregate, so Spark combines partial results
on the map side and shuffles only one row per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.operators.ordered import with_running_sums
from skypulse.session import materialize

from skypulse.functions import HUMIDITY_ZONE_LABELS, humidity_zone, humidity_zone_order, is_present


def ranked(top: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k along `order`."""
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_means(df: DataFrame, key: str, value: str, k: int, highest: bool = True,
                alias: str = "mean") -> DataFrame:
    """The k groups with the highest (or lowest) mean of `value`; null keys and null means excluded.

    Ties go to the smaller key. Spark plans the limit as a top-k merge, not a full sort.
    """
    means = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(value).alias(alias))
        .filter(F.col(alias).isNotNull())
    )
    order = [F.col(alias).desc() if highest else F.col(alias).asc(), F.col(key).asc()]
    return ranked(means.orderBy(*order).limit(k), order).select("rank", key, alias)


def top_k_counts(df: DataFrame, key: str, k: int, alias: str = "rows") -> DataFrame:
    """The k most frequent non-null keys with their row counts; ties go to the smaller key."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    order = [F.col(alias).desc(), F.col(key).asc()]
    return ranked(counts.orderBy(*order).limit(k), order).select("rank", key, alias)


def top_k_shares(df: DataFrame, key: str, k: int) -> DataFrame:
    """Top-k counts plus each count's share of the k kept counts."""
    top = top_k_counts(df, key, k, alias="count")
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return top.withColumn("share", F.col("count") / total)


def keep_top_groups(df: DataFrame, key: str, k: int) -> DataFrame:
    """All rows of the k most frequent groups. The k keys are broadcast: k bounds their size."""
    keys = top_k_counts(df, key, k).select(key)
    return df.join(F.broadcast(keys), on=key, how="left_semi")


def equal_width_histogram(df: DataFrame, value: str, bins: int = 40) -> DataFrame:
    """Counts in `bins` equal-width bins from the minimum to the maximum, empty bins included.

    The maximum falls in the last bin; a constant column puts every value in bin 1. Two
    scalar aggregates give the range, then one grouped count; no rows when there is no value.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).alias("x")).filter(is_present("x"))
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    s = stats.select(F.struct("*")).scalar()
    lo, hi = s["lo"], s["hi"]
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.when(width > 0, F.least(F.floor((F.col("x") - lo) / width).cast("int") + 1, F.lit(bins))) \
        .otherwise(F.lit(1))
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).filter(s["n"] > 0)
    return (
        grid.join(F.broadcast(counts), on="bin", how="left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_start"),
            (lo + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def density_grid(df: DataFrame, lat: str, lon: str, weight: str, cell_deg: float = 10) -> DataFrame:
    """Count, sum and mean of `weight` per `cell_deg` grid cell of the coordinates."""
    rows = df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(weight).isNotNull())
    return rows.groupBy(
        F.floor(F.col(lat) / F.lit(cell_deg)).cast("int").alias("cell_lat"),
        F.floor(F.col(lon) / F.lit(cell_deg)).cast("int").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(weight).alias(f"{_stem(weight)}_sum"),
        F.avg(weight).alias(f"{_stem(weight)}_mean"),
    )


def _stem(name: str) -> str:
    return name.split("_")[0]


def exact_box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact quartiles (linear interpolation at p(n-1)), 1.5 IQR whiskers and outlier counts.

    Values are first reduced to (key, value, count); order statistics are read off running
    counts over the distinct values of each key, so no group's raw values are ever gathered in
    one place. The work per key grows with its number of distinct values, not its rows.
    """
    vals = df.filter(F.col(value).isNotNull() & F.col(key).isNotNull())
    dv = vals.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    dv = dv.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))

    def at(pos: Column) -> Column:
        # The value at 0-based sorted position `pos`: the first distinct value whose running
        # count passes it.
        return F.min(F.when(F.col("_cum") > pos, F.col(value)))

    aggs = [F.first("_n").alias("n")]
    for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        aggs += [at(lo_pos).alias(f"_{name}_lo"), at(hi_pos).alias(f"_{name}_hi"),
                 F.first(pos - lo_pos).alias(f"_{name}_f")]
    quart = dv.groupBy(key).agg(*aggs)
    for name in ("q1", "median", "q3"):
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        quart = quart.withColumn(name, lo + frac * (hi - lo))
    quart = quart.select(key, "n", "q1", "median", "q3").withColumn("iqr", F.col("q3") - F.col("q1"))
    quart = quart.withColumn("_lf", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("_hf", F.col("q3") + 1.5 * F.col("iqr"))
    joined = dv.join(quart, on=key)
    inside = (F.col(value) >= F.col("_lf")) & (F.col(value) <= F.col("_hf"))
    return joined.groupBy(key).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col(value) >= F.col("_lf"), F.col(value))).alias("lower_whisker"),
        F.max(F.when(F.col(value) <= F.col("_hf"), F.col(value))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("outliers"),
    )


def exact_percentiles(df: DataFrame, key: str, value: str, shares: dict[str, float], chunk_rows: int = 100_000) -> DataFrame:
    """Exact percentiles per key, interpolated linearly at p(n-1), also where nearly all values differ.

    They are read off running counts over the distinct values, which are cut into chunks: a key with many
    values takes many tasks. Nulls are left out.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = with_running_sums(materialize(counts), [key], [value], {"_cum": "_c"}, chunk_rows)
    sizes = counts.groupBy(key).agg(F.sum("_c").alias("_n")).withColumnRenamed(key, "_key")
    rows = upto.join(sizes, upto[key].eqNullSafe(sizes["_key"])).drop("_key")
    picked, ends = [], []
    for name, share in shares.items():
        at = F.lit(share) * (F.col("_n") - 1)
        for end, position in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            picked.append(F.min(F.when(F.col("_cum") > position, F.col(value))).alias(f"_{name}_{end}"))
        picked.append(F.first(at - F.floor(at)).alias(f"_{name}_f"))
        low = F.col(f"_{name}_lo")
        ends.append((low + F.col(f"_{name}_f") * (F.col(f"_{name}_hi") - low)).alias(name))
    return rows.groupBy(key).agg(*picked).select(key, *ends)


def distribution_gap(values: DataFrame, key: str, value: str, chunk_rows: int = 100_000) -> DataFrame:
    """(key, gap): the largest distance between the two sides' shares of values at or below any number.

    `values` has key, value and `live`, true for one side and false for the other. Only counts of distinct
    values are sorted, in chunks. The gap is null where a side has no values.
    """
    one = lambda side: F.count_if(side).alias
    counts = materialize(values.groupBy(key, value).agg(one(F.col("live"))("_a"), one(~F.col("live"))("_b")))
    upto = with_running_sums(counts, [key], [value], {"_upto_a": "_a", "_upto_b": "_b"}, chunk_rows)
    sizes = counts.groupBy(key).agg(F.sum("_a").alias("_all_a"), F.sum("_b").alias("_all_b"))
    gap = F.abs(F.try_divide("_upto_a", "_all_a") - F.try_divide("_upto_b", "_all_b"))
    return upto.join(sizes, key).groupBy(key).agg(F.max(gap).alias("gap"))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per key from mergeable sketches: each is a data value whose rank is within
    n / accuracy of the exact rank. Memory per group is bounded by `accuracy`."""
    vals = df.filter(F.col(value).isNotNull() & F.col(key).isNotNull())
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return vals.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        key, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def zone_counts(df: DataFrame, value: str = "humidity") -> DataFrame:
    """Rows per distinct value with its humidity zone, null value included."""
    return df.groupBy(value).agg(F.count(F.lit(1)).alias("rows")).select(
        value, humidity_zone(value).alias("zone"), "rows")


def mean_by_zone(df: DataFrame, value: str = "humidity", measure: str = "visibility_km") -> DataFrame:
    """All four zones in order with rows and the mean of `measure`; an empty zone has a null mean."""
    spark = df.sparkSession
    zones = spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(HUMIDITY_ZONE_LABELS)], "zone_order int, zone string")
    agg = (
        df.select(humidity_zone_order(value).alias("zone_order"), measure)
        .filter(F.col("zone_order").isNotNull())
        .groupBy("zone_order")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(measure).alias("mean_visibility"))
    )
    return zones.join(F.broadcast(agg), on="zone_order", how="left").select(
        "zone_order", "zone", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "mean_visibility")
