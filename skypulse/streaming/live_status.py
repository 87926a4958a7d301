"""The dashboard's status of every city, kept up to date by the stream of scored rows.

Two small tables hold all that the status depends on, so that no refresh reads the lake:

    cities  one row per city: its number of rows and the last known value of each shown column
    tail    the rows of the last two minutes, and the five rows before these of each city

Volatility looks back four rows, so the tail gives the same values as the whole lake. Both tables merge in
any order of arrival: a late row counts as if it had come in time. Every batch writes a new version of
both and of the status; readers take the newest finished one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skypulse.functions import is_present
from skypulse.operators import live as L
from skypulse.schemas import LAKE_COLUMNS
from skypulse.session import latest_version, remove_folder
from skypulse.sources.lake import empty_lake, normalise_lake
from skypulse.sources.sinks import each_batch_sink

SHOWN = ("temperature", "humidity", "predicted_pm2_5", "buffer_status")
HORIZON = "2 minutes"  # of the alert; the header's 60 seconds lie within it
LOOK_BACK = 5
KEPT_VERSIONS = 20
COLUMNS = ["selection", "total_events", "latest_event", "recent_events", "avg_temperature", "avg_pm2_5", "avg_humidity",
           "avg_volatility", "volatility_delta", "status", "cities", "summary", "warming_up"]


def city_state(rows: DataFrame) -> DataFrame:
    """Rows per city, the newest event time, and each shown column's last value with its place in lake order."""
    place = F.struct("event_time", *[c for c in LAKE_COLUMNS if c != "city"])
    types = dict(rows.dtypes)

    def last(c: str) -> Column:
        known = is_present(c) if types[c] == "double" else F.col(c).isNotNull()
        return F.max(F.when(known & F.col("event_time").isNotNull(), F.struct(place.alias("place"), F.col(c).alias("value"))))

    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("events"), F.max("event_time").alias("event_time"),
                                    *[last(c).alias(f"last_{c}") for c in SHOWN])


def merged_cities(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.unionByName(other).groupBy("city").agg(F.sum("events").alias("events"), F.max("event_time").alias("event_time"),
                                                      *[F.max(f"last_{c}").alias(f"last_{c}") for c in SHOWN])


def tail_rows(rows: DataFrame, cities: DataFrame) -> DataFrame:
    """The rows within the horizon of the newest event in `cities`, and each city's last ones before them."""
    since = L.newest_event(cities) - L.interval(HORIZON)
    newest_first = Window.partitionBy("city").orderBy(*[F.col(c).desc() for c in L.LAKE_ORDER if c != "city"])
    before = rows.where((F.col("event_time") < since) & F.col("city").isNotNull()).withColumn("_nth", F.row_number().over(newest_first))
    return rows.where(F.col("event_time") >= since).unionByName(before.where(F.col("_nth") <= LOOK_BACK).drop("_nth"))


def status(cities: DataFrame, tail: DataFrame) -> DataFrame:
    """One row for `All` and one per city, as `live_status_report` gives for that selection."""
    vol = L.rolling_volatility(tail, n=LOOK_BACK)
    now = L.latest_per_key(vol, columns=("temp_volatility",)).select("city", "temp_volatility", F.lit(True).alias("timed"))
    known = cities.where("city is not null").select("city", *[F.col(f"last_{c}.value").alias(c) for c in SHOWN]).join(now, "city", "left")
    timed = known.where("timed")
    everywhere = L.one_row(cities.sparkSession, [L.snapshot_gauges(timed), L.buffer_status_summary(timed)])
    each = known.where(F.col("city") != L.ALL).select(
        F.col("city").alias("selection"), F.col("temperature").alias("avg_temperature"), F.col("predicted_pm2_5").alias("avg_pm2_5"),
        F.col("humidity").alias("avg_humidity"), F.col("temp_volatility").alias("avg_volatility"),
        (F.col("temp_volatility") - 0.5).alias("volatility_delta"),
        F.when(F.col("timed"), F.col("buffer_status")).otherwise("Mixed").alias("summary"))
    each = each.withColumn("warming_up", F.coalesce(F.col("summary").contains("Buffering"), F.lit(False)))
    total = cities.agg(F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"))
    header = L.one_row(cities.sparkSession, [total, L.stream_telemetry(tail).drop("total_events"), L.anomaly_status(vol, HORIZON, anchor_of=cities)])
    shared = header.select(F.struct("*")).scalar()
    rows = everywhere.withColumn("selection", F.lit(L.ALL)).unionByName(each)
    return rows.select("*", *[shared[c].alias(c) for c in header.columns]).select(*COLUMNS)


def _state(spark: SparkSession, version: str | None) -> tuple[DataFrame, DataFrame]:
    if version is None:
        return city_state(empty_lake(spark)), empty_lake(spark)
    return spark.read.parquet(f"{version}/cities"), spark.read.parquet(f"{version}/tail")


def update_status(batch: DataFrame, batch_id: int, folder: str) -> str | None:
    """Merge one batch into a new version below `folder`; a batch that is already in is left out (None)."""
    spark = batch.sparkSession
    before = latest_version(spark, folder, "status/_SUCCESS")
    if before is not None and int(before.rpartition("/v")[2].partition("-")[0]) >= batch_id:
        return None
    path = f"{folder}/v{batch_id:012d}-{uuid.uuid4().hex}"
    cities, tail = _state(spark, before)
    rows = normalise_lake(batch).persist()
    try:
        merged_cities(cities, city_state(rows)).write.parquet(f"{path}/cities")
        cities = spark.read.parquet(f"{path}/cities")
        tail_rows(tail.unionByName(rows), cities).write.parquet(f"{path}/tail")
    finally:
        rows.unpersist()
    status(*_state(spark, path)).coalesce(1).write.parquet(f"{path}/status")
    return path


def keep_status(rows: DataFrame, folder: str, trigger="10 seconds") -> StreamingQuery:
    """Keep the status below `folder` up to date from a stream of lake rows.

    The checkpoint lies in the same folder, so a restart goes on where the last finished batch ended. Of the
    versions that this run wrote, the last KEPT_VERSIONS stay for readers that are still at work.
    """
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if (path := update_status(batch, batch_id, f"{folder}/versions")) is not None:
            own.append(path)
        while len(own) > KEPT_VERSIONS:
            remove_folder(rows.sparkSession, own.pop(0))

    return each_batch_sink(rows, write, f"{folder}/checkpoint", trigger)


def read_status(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished status; before the first batch, that of an empty lake."""
    version = latest_version(spark, f"{folder}/versions", "status/_SUCCESS")
    return status(*_state(spark, None)) if version is None else spark.read.parquet(f"{version}/status")
