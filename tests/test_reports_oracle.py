"""Historical and live reports against their reference SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from same_rows import assert_same_rows, duck
from skypulse.plans import history_reports as H
from skypulse.plans import history_reports_sql as HS
from skypulse.plans import live_reports as L
from skypulse.plans import live_reports_sql as LS

HISTORY_CASES = [
    (H.load_history, HS.LOAD_HISTORY_SQL),
    (H.forest_training_rows, HS.FOREST_TRAINING_ROWS_SQL),
    (H.boosted_training_rows, HS.BOOSTED_TRAINING_ROWS_SQL),
    (H.wind_histogram, HS.WIND_HISTOGRAM_SQL),
    (H.temperature_density_grid, HS.TEMPERATURE_DENSITY_GRID_SQL),
    (H.feels_like_gap, HS.FEELS_LIKE_GAP_SQL),
    (H.ordered_readings, HS.ORDERED_READINGS_SQL),
    (H.time_features, HS.TIME_FEATURES_SQL),
    (H.global_kpis, HS.GLOBAL_KPIS_SQL),
    (H.hottest_countries, HS.HOTTEST_COUNTRIES_SQL),
    (H.coldest_countries, HS.COLDEST_COUNTRIES_SQL),
    (H.pollution_hotspots, HS.POLLUTION_HOTSPOTS_SQL),
    (H.top_conditions, HS.TOP_CONDITIONS_SQL),
    (H.most_frequent_countries, HS.MOST_FREQUENT_COUNTRIES_SQL),
    (H.top_country_rows, HS.TOP_COUNTRY_ROWS_SQL),
    (H.uv_box_stats, HS.UV_BOX_STATS_SQL),
    (H.humidity_zones, HS.HUMIDITY_ZONES_SQL),
    (H.visibility_by_humidity_zone, HS.VISIBILITY_BY_HUMIDITY_ZONE_SQL),
]

LIVE_CASES = [
    (L.scored_lake, LS.LOAD_SCORED_LAKE_SQL),
    (L.readings_for_city, LS.READINGS_FOR_CITY_SQL),
    (L.recent_readings, LS.RECENT_READINGS_SQL),
    (L.pm25_bands, LS.PM25_BANDS_SQL),
    (L.buffer_status_labels, LS.BUFFER_STATUS_LABELS_SQL),
    (L.stream_telemetry, LS.STREAM_TELEMETRY_SQL),
    (L.distinct_cities, LS.DISTINCT_CITIES_SQL),
    (L.latest_events, LS.LATEST_EVENTS_SQL),
    (L.rolling_volatility, LS.ROLLING_VOLATILITY_SQL),
    (L.recent_unstable_cities, LS.RECENT_UNSTABLE_CITIES_SQL),
    (L.anomaly_status, LS.ANOMALY_STATUS_SQL),
    (L.latest_per_city, LS.LATEST_PER_CITY_SQL),
    (L.snapshot_gauges, LS.SNAPSHOT_GAUGES_SQL),
    (L.buffer_status_summary, LS.BUFFER_STATUS_SUMMARY_SQL),
    (L.trend_tail, LS.TREND_TAIL_SQL),
    (L.map_point_weights, LS.MAP_POINT_WEIGHTS_SQL),
    (L.latest_with_coordinates, LS.LATEST_WITH_COORDINATES_SQL),
    (L.live_status_report, LS.LIVE_STATUS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY_CASES + LIVE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("job,sql", HISTORY_CASES + LIVE_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_rows_match_reference_sql(spark, job, sql):
    import os

    from same_rows import data_root

    odd = os.path.join(data_root(), "..", "odd") if not os.path.isdir(os.path.join(data_root(), "odd")) \
        else os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no folder of odd rows next to the scale folders")
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_stream_landings_match_reference_sql(spark, sf_tiny):
    from skypulse.plans import streams
    from skypulse.plans import streams_sql as SS

    con = duck(sf_tiny)
    assert_same_rows(streams.read_topic_messages(spark, sf_tiny), con, SS.READ_TOPIC_MESSAGES_SQL)
    assert_same_rows(streams.append_lake_stream(spark, sf_tiny), con, SS.APPEND_LAKE_STREAM_SQL)


def test_training_sequences_match_reference_sql(spark, sf_small):
    from skypulse.plans import models
    from skypulse.plans import models_sql as MS

    assert_same_rows(models.training_sequences(spark, sf_small), duck(sf_small), MS.TRAINING_SEQUENCES_SQL)


def test_scaler_and_scaled_sequences_match_reference_sql(spark, sf_small):
    from skypulse.plans import models
    from skypulse.plans import models_sql as MS

    con = duck(sf_small)
    assert_same_rows(models.fit_feature_scaler(spark, sf_small), con, MS.FIT_FEATURE_SCALER_SQL)
    assert_same_rows(models.scale_sequences(spark, sf_small), con, MS.SCALE_SEQUENCES_SQL)


def test_window_summary_and_header_match_reference_sql(spark, sf_small, scratch_dir):
    from skypulse.plans import live_reports, streams
    from skypulse.plans import live_reports_sql as LS2
    from skypulse.plans import streams_sql as SS
    from skypulse.session import table_path

    con = duck(sf_small)
    streams.resume_window_query(spark, table_path(sf_small, "weather_messages"), f"{scratch_dir}/w", f"{scratch_dir}/c")
    assert_same_rows(streams.read_final_windows(spark, f"{scratch_dir}/w"), con, SS.RESUME_WINDOW_STREAM_SQL)
    assert_same_rows(live_reports.formatted_metrics(spark, sf_small), con, LS2.FORMATTED_METRICS_SQL)
