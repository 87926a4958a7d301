"""Readers: the delimited history export, name sanitising and a missing lake."""

from __future__ import annotations

import os

import pytest

from skypulse.sources.history import load_history, read_history_csv, sanitize_columns
from skypulse.sources.lake import load_scored_lake
from skypulse.plans import history_reports


def test_history_csv_round_trip(spark, sf_tiny, scratch_dir):
    hist = spark.read.parquet(os.path.join(sf_tiny, "history_readings.parquet"))
    # The export's label header carries a dot, as the raw download does.
    exported = hist.withColumnRenamed("air_quality_pm2_5", "air_quality_PM2.5")
    path = os.path.join(scratch_dir, "history_csv")
    exported.write.option("header", True).csv(path)
    back = read_history_csv(spark, path, schema=exported.schema)
    assert "air_quality_PM2_5" in back.columns
    loaded = load_history(back)
    assert loaded.count() == hist.count()
    inferred = read_history_csv(spark, path)
    assert inferred.count() == hist.count()


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, `a-b` int")
    with pytest.raises(ValueError):
        sanitize_columns(df)


def test_missing_lake_is_empty(spark, scratch_dir):
    lake = load_scored_lake(spark, os.path.join(scratch_dir, "no_lake_here"))
    assert lake.count() == 0
    assert lake.columns[-1] == "event_time"
    os.makedirs(os.path.join(scratch_dir, "empty_lake"))
    assert load_scored_lake(spark, os.path.join(scratch_dir, "empty_lake")).count() == 0


def test_live_status_on_a_missing_lake(spark, scratch_dir):
    from skypulse.plans.live_reports import live_status_report

    row = live_status_report(spark, scratch_dir, lake_path=os.path.join(scratch_dir, "none")).first()
    assert row.total_events == 0 and row.latest_event is None and row.recent_events == 0
    assert row.status == "GOOD" and row.cities == "" and row.summary == "Mixed" and row.warming_up is False


def test_seeded_sample_is_exact_and_repeatable(spark, sf_small):
    from skypulse.operators.sampling import seeded_sample

    raw = spark.read.parquet(os.path.join(sf_small, "history_readings.parquet"))
    a = seeded_sample(raw, 3000, 42)
    b = seeded_sample(raw.repartition(7), 3000, 42)
    assert a.count() == 3000
    rows_a = sorted(map(tuple, a.collect()), key=repr)
    assert rows_a == sorted(map(tuple, b.collect()), key=repr)
    c = sorted(map(tuple, seeded_sample(raw, 3000, 7).collect()), key=repr)
    assert c != rows_a
    assert history_reports.seeded_sample(spark, sf_small).count() == 3000


def test_historical_report_writes_every_panel(spark, sf_tiny, scratch_dir):
    out = history_reports.historical_report(spark, sf_tiny, out_dir=os.path.join(scratch_dir, "report"))
    panels = {r.panel: r.rows for r in out.collect()}
    assert set(panels) == set(history_reports.HISTORICAL_PANELS)
    assert panels["global_kpis"] == 1 and panels["wind_histogram"] == 40
