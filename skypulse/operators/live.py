"""Live reports over the scored lake: volatility, latest state, alerts, gauges and the event log.

The lake has no row id. Its order is event time, then every other column in table order,
ascending with nulls first. Identical rows are interchangeable, so that order is total in
effect. Where a per-row value depends on position (the rolling volatility of two copies of a
row), `lake_rank` carries the position the window used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skypulse.functions import (
    ACTIVE_TEXT,
    buffer_fill,
    map_point_weight,
    nan_to_null,
    one_decimal_text,
    pm25_band,
    thousands,
    time_of_day_text,
    volatility_flag,
)
from skypulse.operators.ordered import CHUNK, HALO, OrderKey, trailing_window, with_chunks, with_halo
from skypulse.schemas import LAKE_COLUMNS
from skypulse.session import materialize

ALL = "All"
LAKE_ORDER = ["event_time"] + LAKE_COLUMNS


def interval(horizon) -> Column:
    """`"2 minutes"`-style text or a number of seconds as an interval literal."""
    if isinstance(horizon, (int, float)):
        return F.make_dt_interval(secs=F.lit(float(horizon)))
    return F.expr(f"INTERVAL {horizon}")


def newest_event(lake: DataFrame, ts: str = "event_time") -> Column:
    """The greatest event time of the whole table, as a scalar subquery."""
    return lake.select(F.max(ts)).scalar()


def filter_recent(lake: DataFrame, horizon="60 seconds", ts: str = "event_time",
                  anchor_of: DataFrame | None = None) -> DataFrame:
    """Rows at or after (newest event of `anchor_of`, default the table itself) minus `horizon`."""
    anchor = newest_event(anchor_of if anchor_of is not None else lake, ts)
    return lake.filter(F.col(ts) >= anchor - interval(horizon))


def filter_city(df: DataFrame, city: str = ALL, key: str = "city") -> DataFrame:
    """One city's rows as exact text, or every row (null city included) for `All`."""
    if city == ALL:
        return df
    return df.filter(F.col(key) == F.lit(city))


def rolling_volatility(lake: DataFrame, n: int = 5, value: str = "temperature", key: str = "city",
                       chunk_rows: int = 100_000) -> DataFrame:
    """Sample standard deviation of `value` over each row and the n-1 rows before it, per key.

    Rows without an event time or a key are dropped. NaN counts as missing; fewer than two
    values give 0.0. Adds `temp_volatility`, `is_anomaly` and `lake_rank`, a (chunk, row)
    pair that increases along lake order within a key. Keys are cut into time chunks of about
    `chunk_rows` rows, so one busy city spreads over many tasks.
    """
    rows = lake.filter(F.col("event_time").isNotNull() & F.col(key).isNotNull())
    order = [OrderKey(c) for c in LAKE_ORDER if c != key]
    rows = with_chunks(rows, [key], order, chunk_rows)
    ctx = with_halo(rows, [key], order, F.col(CHUNK), n)
    w = trailing_window([key], order, n)
    v = nan_to_null(value)
    seq = Window.partitionBy(key, CHUNK).orderBy(*[o.asc() for o in order])
    out = (
        ctx.withColumn("temp_volatility", F.when(F.count(v).over(w) >= 2, F.stddev_samp(v).over(w))
                       .otherwise(F.lit(0.0)))
        .withColumn("lake_rank", F.struct(F.col(CHUNK).alias("chunk"), F.row_number().over(seq).alias("row")))
        .filter(~F.col(HALO))
        .drop(CHUNK, HALO)
    )
    return out.withColumn("is_anomaly", volatility_flag("temp_volatility"))


def anomaly_episodes(vol: DataFrame, key: str = "city") -> DataFrame:
    """Unbroken spells of flagged rows per key: number, first and last time, rows and top volatility.

    Spells are found within each chunk of `rolling_volatility`. A small table with one row per key and
    chunk then tells how many began before, and whether one goes on across the border.
    """
    rows = materialize(vol.select(key, "event_time", "temp_volatility", "is_anomaly", F.col("lake_rank.chunk").alias("chunk"),
                                  F.col("lake_rank.row").alias("row")))
    here = Window.partitionBy(key, "chunk").orderBy("row")
    opens = F.col("is_anomaly") & ~F.lag("is_anomaly", 1, False).over(here)
    rows = rows.withColumn("opens", opens.cast("int"))
    chunks = rows.groupBy(key, "chunk").agg(F.sum("opens").alias("opened"), F.min_by("is_anomaly", "row").alias("first"),
                                            F.max_by("is_anomaly", "row").alias("last"))
    order = Window.partitionBy(key).orderBy("chunk")
    chunks = chunks.withColumn("goes_on", (F.col("first") & F.lag("last", 1, False).over(order)).cast("int"))
    began = F.sum(F.col("opened") - F.col("goes_on")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    before = chunks.select(key, "chunk", (F.coalesce(began, F.lit(0)) - F.col("goes_on")).alias("before"))
    numbered = rows.withColumn("nth", F.sum("opens").over(here)).where("is_anomaly").join(before, [key, "chunk"])
    return numbered.groupBy(key, (F.col("before") + F.col("nth")).cast("int").alias("episode")).agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"), F.count(F.lit(1)).alias("readings"),
        F.max("temp_volatility").alias("max_volatility"))


def latest_per_key(vol: DataFrame, key: str = "city",
                   columns=("latitude", "longitude", "temperature", "humidity", "wind_speed",
                            "predicted_pm2_5", "buffer_status", "temp_volatility", "is_anomaly")) -> DataFrame:
    """Per key: the greatest event time and, per column, its last non-null, non-NaN value.

    Values may come from different rows. One aggregation with `max_by` per column; the
    ordering value is null where the column is missing, so such rows never win.
    """
    types = dict(vol.dtypes)
    rank = F.struct(F.col("event_time"), F.col("lake_rank"))
    aggs = [F.max("event_time").alias("event_time")]
    for c in columns:
        present = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        aggs.append(F.max_by(F.col(c), F.when(present, rank)).alias(c))
    return vol.groupBy(key).agg(*aggs)


def recent_unstable(vol: DataFrame, horizon="2 minutes", anchor_of: DataFrame | None = None) -> DataFrame:
    """Per city with a flagged row in the horizon: first flagged time, flagged rows, top volatility."""
    recent = filter_recent(vol, horizon, anchor_of=anchor_of).filter(F.col("is_anomaly"))
    return recent.groupBy("city").agg(
        F.min("event_time").alias("first_flagged"),
        F.count(F.lit(1)).alias("flagged_rows"),
        F.max("temp_volatility").alias("max_volatility"),
    )


def anomaly_status(vol: DataFrame, horizon="2 minutes", anchor_of: DataFrame | None = None) -> DataFrame:
    """One row: `ANOMALY DETECTED` with the alerted cities in order of first flag, or `GOOD`."""
    firsts = recent_unstable(vol, horizon, anchor_of)
    ordered = F.array_sort(F.collect_list(F.struct(F.col("first_flagged"), F.col("city"))))
    return firsts.agg(ordered.alias("alerts")).select(
        F.when(F.size("alerts") > 0, F.lit("ANOMALY DETECTED")).otherwise(F.lit("GOOD")).alias("status"),
        F.array_join(F.transform("alerts", lambda a: a["city"]), ", ").alias("cities"),
    )


def snapshot_gauges(latest: DataFrame, city: str = ALL, volatility_ref: float = 0.5) -> DataFrame:
    """Means over the kept cities of their latest temperature, PM2.5, humidity and volatility."""
    kept = filter_city(latest, city)
    return kept.agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("predicted_pm2_5").alias("avg_pm2_5"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("temp_volatility").alias("avg_volatility"),
    ).withColumn("volatility_delta", F.col("avg_volatility") - F.lit(volatility_ref))


def buffer_status_summary(latest: DataFrame, city: str = ALL) -> DataFrame:
    """The single kept city's status, else `Mixed`; warming up iff the text says `Buffering`."""
    kept = filter_city(latest, city)
    summary = F.when(F.count(F.lit(1)) == 1, F.max("buffer_status")).otherwise(F.lit("Mixed"))
    return kept.agg(summary.alias("summary")).withColumn(
        "warming_up", F.coalesce(F.col("summary").contains("Buffering"), F.lit(False)))


def stream_telemetry(lake: DataFrame, horizon="60 seconds") -> DataFrame:
    """One row: all rows, the newest event time and the rows within `horizon` of it."""
    anchor = newest_event(lake)
    return lake.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.max("event_time").alias("latest_event"),
        F.count_if(F.col("event_time") >= anchor - interval(horizon)).alias("recent_events"),
    )


def latest_events(lake: DataFrame, n: int = 5) -> DataFrame:
    """The n newest rows by lake order reversed, ranked 1..n."""
    rows = lake.filter(F.col("event_time").isNotNull())
    order = [F.col(c).desc_nulls_last() for c in LAKE_ORDER]
    top = rows.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "event_time", "city", "temperature", "humidity", "predicted_pm2_5")


def trend_tail(vol: DataFrame, city: str = ALL, n: int = 300) -> DataFrame:
    """The last n rows of the selection in lake order, numbered oldest first."""
    kept = filter_city(vol, city)
    order = [F.col(c).asc_nulls_first() for c in LAKE_ORDER] + [F.col("lake_rank").asc()]
    newest_first = [F.col(c).desc_nulls_last() for c in LAKE_ORDER] + [F.col("lake_rank").desc()]
    top = kept.orderBy(*newest_first).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "event_time", "city", "predicted_pm2_5", "temp_volatility")


def distinct_keys(lake: DataFrame, key: str = "city") -> DataFrame:
    return lake.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(key)


def pm25_band_counts(lake: DataFrame) -> DataFrame:
    return lake.groupBy(pm25_band("predicted_pm2_5").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("city").alias("cities"))


def buffer_status_counts(lake: DataFrame) -> DataFrame:
    return lake.groupBy("buffer_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("predicted_pm2_5") == 0.0).alias("zero_predictions"),
    ).select("buffer_status", buffer_fill("buffer_status").alias("fill"), "rows", "zero_predictions")


def station_coordinates(stations: DataFrame) -> DataFrame:
    """One row per city name: the coordinates of the station with the smallest id."""
    return stations.groupBy("city").agg(F.min_by(F.struct("lat", "lon"), "station_id").alias("s")).select(
        "city", F.col("s.lat").alias("lat"), F.col("s.lon").alias("lon"))


def latest_with_coordinates(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Each city's latest PM2.5 at its station's coordinates; unknown places sit at (0, 0).

    The station table is reduced to one row per name before the join. Spark broadcasts it
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    coords = station_coordinates(stations)
    joined = latest.join(coords, on="city", how="left")
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return joined.select(
        "city",
        F.when(known, F.col("lat")).otherwise(F.lit(0.0)).alias("lat"),
        F.when(known, F.col("lon")).otherwise(F.lit(0.0)).alias("lon"),
        "predicted_pm2_5",
        F.col("predicted_pm2_5").alias("weight"),
    )


def unplaced_cities(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Cities of `readings` (city, one row each) that the station list places at (0, 0) or ambiguously.

    (city, readings, stations, lat, lon, at_fallback). A station really at (0, 0) is no fallback.
    """
    counts = readings.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("readings"))
    named = stations.groupBy("city").agg(F.count(F.lit(1)).alias("stations"), F.min_by(F.struct("lat", "lon"), "station_id").alias("s"))
    joined = counts.join(named, "city", "left").withColumn("at_fallback", F.col("s.lat").isNull() | F.col("s.lon").isNull())
    place = lambda c: F.when(F.col("at_fallback"), F.lit(0.0)).otherwise(F.col(f"s.{c}")).alias(c)
    return joined.where(F.col("at_fallback") | (F.col("stations") > 1)).select(
        "city", "readings", F.coalesce("stations", F.lit(0)).cast("bigint").alias("stations"), place("lat"), place("lon"), "at_fallback")


def map_points(latest: DataFrame) -> DataFrame:
    return latest.select("city", "latitude", "longitude", "is_anomaly", "predicted_pm2_5",
                         map_point_weight("is_anomaly", "predicted_pm2_5").alias("weight"))


def formatted_metrics(telemetry: DataFrame, gauges: DataFrame) -> DataFrame:
    """Header text: separated total, newest time of day, recent count and one-decimal means."""
    t = telemetry.select(F.struct("*")).scalar()
    g = gauges.select(F.struct("*")).scalar()
    return telemetry.sparkSession.range(1).select(
        thousands(t["total_events"]).alias("total_events"),
        time_of_day_text(t["latest_event"]).alias("latest_time"),
        t["recent_events"].cast("string").alias("recent_events"),
        one_decimal_text(g["avg_temperature"]).alias("avg_temperature"),
        one_decimal_text(g["avg_pm2_5"]).alias("avg_pm2_5"),
    )


def one_row(spark, parts: list[DataFrame]) -> DataFrame:
    """Place the columns of several one-row results side by side, as scalar subqueries."""
    cols = []
    for part in parts:
        s = part.select(F.struct("*")).scalar()
        cols.extend(s[c].alias(c) for c in part.columns)
    return spark.range(1).select(*cols)


__all__ = [
    "ACTIVE_TEXT",
    "ALL",
    "anomaly_episodes",
    "anomaly_status",
    "buffer_status_counts",
    "buffer_status_summary",
    "distinct_keys",
    "filter_city",
    "filter_recent",
    "formatted_metrics",
    "latest_events",
    "latest_per_key",
    "latest_with_coordinates",
    "map_points",
    "one_row",
    "pm25_band_counts",
    "recent_unstable",
    "rolling_volatility",
    "snapshot_gauges",
    "stream_telemetry",
    "trend_tail",
]
