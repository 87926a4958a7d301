"""Live dashboard jobs over the scored lake (`scored_readings` in a data folder).

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame; only the final, small result reaches whoever collects it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from skypulse.operators import live as L
from skypulse.plans.feed import parse_messages_v1
from skypulse.session import read_table, stable_path, table_path, use_utc
from skypulse.sources import lake as lake_files
from skypulse.sources.lake import load_scored_lake
from skypulse.streaming.jobs import FOREST_FEATURES, complete

LAKE_TABLE = "scored_readings"
VOL_COLUMNS = ["city", "event_time", "temperature", "humidity", "predicted_pm2_5", "buffer_status",
               "temp_volatility", "is_anomaly"]
LATEST_COLUMNS = ["city", "event_time", "latitude", "longitude", "temperature", "humidity", "wind_speed",
                  "predicted_pm2_5", "buffer_status", "temp_volatility", "is_anomaly"]


def scored_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake with a parsed event time; a missing lake is an empty table."""
    use_utc(spark)
    return load_scored_lake(spark, table_path(data_dir, LAKE_TABLE))


def readings_for_city(spark: SparkSession, data_dir: str, city: str = L.ALL) -> DataFrame:
    """The lake rows of one city (exact text), or every row for the selection `All`."""
    return L.filter_city(scored_lake(spark, data_dir), city)


def recent_readings(spark: SparkSession, data_dir: str, horizon="60 seconds") -> DataFrame:
    """Lake rows at or after the lake's newest event minus `horizon` (inclusive); rows without a time
    are dropped.
    """
    return L.filter_recent(scored_lake(spark, data_dir), horizon)


def pm25_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct cities per PM2.5 band (good below 15, moderate below 35, unhealthy from 35;
    null for a missing value).
    """
    return L.pm25_band_counts(scored_lake(spark, data_dir))


def buffer_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per status text of the sequence lake, with its fill level (1-9 warm-up, 10 active) and rows
    predicting exactly 0.0.
    """
    return L.buffer_status_counts(scored_lake(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per lake row, the sample deviation of temperature over it and the n-1 rows before it in its
    city, with the anomaly flag.
    """
    return L.rolling_volatility(scored_lake(spark, data_dir), n=n).select(*VOL_COLUMNS)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken spell of unstable temperature per city over the whole lake, oldest first."""
    return L.anomaly_episodes(L.rolling_volatility(scored_lake(spark, data_dir)))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the scored lake by event date, without repeated rows and small files, and read it back."""
    lake = scored_lake(spark, data_dir)
    return lake_files.compact_lake(lake, stable_path(spark, "lakes", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]))


def station_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of the scored lakes that the station list can't place, or places ambiguously.

    The first-generation lake holds the complete readings of its topic.
    """
    first = complete(parse_messages_v1(spark, data_dir), FOREST_FEATURES).select("city")
    return L.unplaced_cities(scored_lake(spark, data_dir).select("city").unionAll(first), read_table(spark, data_dir, "stations"))


def stream_telemetry(spark: SparkSession, data_dir: str, horizon="60 seconds") -> DataFrame:
    """One row: total lake rows, the newest event time and the rows within `horizon` of it."""
    return L.stream_telemetry(scored_lake(spark, data_dir), horizon)


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities present in the lake, exact text, sorted by code point; the report's city selector."""
    return L.distinct_keys(scored_lake(spark, data_dir))


def _latest(lake: DataFrame) -> DataFrame:
    return L.latest_per_key(L.rolling_volatility(lake)).select(*LATEST_COLUMNS)


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest state: the newest event time and, per column, its last non-null value in lake
    order.
    """
    return _latest(scored_lake(spark, data_dir))


def snapshot_gauges(spark: SparkSession, data_dir: str, city: str = L.ALL) -> DataFrame:
    """Gauge values: means over the selected cities of their latest temperature, PM2.5, humidity and
    volatility.
    """
    return L.snapshot_gauges(_latest(scored_lake(spark, data_dir)), city)


def anomaly_status(spark: SparkSession, data_dir: str, horizon="2 minutes") -> DataFrame:
    """One-line alert: cities with an unstable reading in the last `horizon`, in order of first flag,
    and the overall status.
    """
    lake = scored_lake(spark, data_dir)
    return L.anomaly_status(L.rolling_volatility(lake), horizon, anchor_of=lake)


def recent_unstable_cities(spark: SparkSession, data_dir: str, horizon="2 minutes") -> DataFrame:
    """Cities with unstable temperature in the last `horizon` of the lake.

    Volatility is computed over each city's full history first; only then are rows cut to the
    horizon before the newest event of the whole table.
    """
    lake = scored_lake(spark, data_dir)
    return L.recent_unstable(L.rolling_volatility(lake), horizon, anchor_of=lake)


def buffer_status_summary(spark: SparkSession, data_dir: str, city: str = L.ALL) -> DataFrame:
    """The selected city's model warm-up status, or `Mixed` when the selection holds more or fewer than
    one city.
    """
    return L.buffer_status_summary(_latest(scored_lake(spark, data_dir)), city)


def latest_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n newest lake rows of all cities, ranked newest first, for the live event log."""
    return L.latest_events(scored_lake(spark, data_dir), n)


def trend_tail(spark: SparkSession, data_dir: str, city: str = L.ALL, n: int = 300) -> DataFrame:
    """The last n rows of the selection in lake order, numbered oldest first, behind the PM2.5 and
    volatility trends.
    """
    return L.trend_tail(L.rolling_volatility(scored_lake(spark, data_dir)), city, n)


def latest_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest PM2.5 placed at its station's coordinates (smallest station id per name; (0,
    0) when unknown).
    """
    stations = read_table(spark, data_dir, "stations")
    return L.latest_with_coordinates(_latest(scored_lake(spark, data_dir)), stations)


def map_point_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live map points: latest position and a marker weight of 25 when unstable, else latest PM2.5 plus 5."""
    return L.map_points(_latest(scored_lake(spark, data_dir)))


def formatted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live header as display text: separated total, newest time of day, recent count and one-
    decimal means.
    """
    lake = scored_lake(spark, data_dir)
    return L.formatted_metrics(L.stream_telemetry(lake), L.snapshot_gauges(_latest(lake)))


def live_status_report(spark: SparkSession, data_dir: str, city: str = L.ALL,
                       lake_path: str | None = None) -> DataFrame:
    """Header, gauges, alert and model status for one selection, in one row.

    The whole lake is re-read on every call, as a refreshing dashboard does; a missing lake
    gives zero counts and nulls. Volatility and latest state are computed once and shared.
    """
    use_utc(spark)
    lake = load_scored_lake(spark, lake_path or table_path(data_dir, LAKE_TABLE))
    vol = L.rolling_volatility(lake)
    latest = L.latest_per_key(vol)
    return L.one_row(spark, [
        L.stream_telemetry(lake),
        L.snapshot_gauges(latest, city),
        L.anomaly_status(vol, "2 minutes", anchor_of=lake),
        L.buffer_status_summary(latest, city),
    ])


def refresh_live_status(spark: SparkSession, lake_path: str, city: str = L.ALL, every_seconds: float = 5.0,
                        refreshes: int | None = None, on_result=None) -> None:
    """Recompute the live status every `every_seconds`, re-reading the whole lake each time.

    `on_result` receives each one-row result as a dict; `refreshes` bounds the loop.
    """
    import time

    done = 0
    while refreshes is None or done < refreshes:
        row = live_status_report(spark, "", city, lake_path=lake_path).first()
        if on_result is not None:
            on_result(row.asDict())
        done += 1
        if refreshes is None or done < refreshes:
            time.sleep(every_seconds)
