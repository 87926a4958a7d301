"""Chunks of hot keys, spells across their borders, lake versions and reports on distributions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skypulse.operators import live, reports
from skypulse.operators.ordered import CHUNK, OrderKey, with_chunks, with_running_sums
from skypulse.plans import live_reports, models, quality
from skypulse.schemas import LAKE, SEQUENCE_FEATURES
from skypulse.session import read_table, table_path
from skypulse.sources.lake import compact_lake, load_scored_lake


def test_chunks_keep_their_size(spark):
    """One early time, many missing and many equal times of one busy key."""
    rows = [("hot", t, k) for k, t in enumerate([0] + [None] * 700 + [10**9] * 700 + list(range(10**9, 10**9 + 700)))] + [("cold", 5, 1)]
    df = spark.createDataFrame(rows, "city string, t bigint, n bigint").repartition(3)
    order = [OrderKey("t", nulls_first=False), OrderKey("n")]
    cut = with_chunks(df, ["city"], order, 100)
    assert cut.groupBy(CHUNK).count().agg(F.max("count")).first()[0] <= 200
    by_city = [(r.n, r[CHUNK]) for r in cut.where("city = 'hot'").orderBy(F.col("t").asc_nulls_last(), "n").collect()]
    assert [c for _, c in by_city] == sorted(c for _, c in by_city)
    sums = with_running_sums(df, ["city"], order, {"upto": "n"}, 100).where("city = 'hot'").orderBy(F.col("t").asc_nulls_last(), "n").collect()
    assert [r.upto for r in sums] == np.cumsum([n for n, _ in by_city]).tolist()


@pytest.mark.parametrize("chunk_rows", [7, 100_000])
def test_spells_run_across_chunks(spark, chunk_rows):
    rng = np.random.default_rng(5)
    rows = []
    for city, n in (("hot", 300), ("calm", 20), ("cold", 40)):
        swings = np.repeat(rng.random(n // 20) < 0.4, 20)
        for k, swing in enumerate(swings):
            rows.append((city, f"2026-03-01T12:{k // 60:02d}:{k % 60:02d}+00:00", float(rng.normal(0, 5 * swing * (city != "calm"))), 1.0))
    lake = spark.createDataFrame(rows, "city string, timestamp string, temperature double, predicted_pm2_5 double")
    from skypulse.sources.lake import normalise_lake

    vol = live.rolling_volatility(normalise_lake(lake), chunk_rows=chunk_rows)
    want = []
    for city in ("hot", "calm", "cold"):
        spells, before = [], False
        temperatures = [r[2] for r in rows if r[0] == city]
        times = [dt.datetime.fromisoformat(r[1]).replace(tzinfo=None) for r in rows if r[0] == city]
        for k, time in enumerate(times):
            last = temperatures[max(0, k - 4):k + 1]
            v = float(np.std(last, ddof=1)) if len(last) > 1 else 0.0
            if v > 1:
                if not before:
                    spells.append([time, time, 0, 0.0])
                spells[-1][1:] = [time, spells[-1][2] + 1, max(v, spells[-1][3])]
            before = v > 1
        want += [(city, i, *s[:3], pytest.approx(s[3])) for i, s in enumerate(spells, 1)]
    got = live.anomaly_episodes(vol).orderBy(F.col("city") == "cold", F.col("city") == "calm", "episode").collect()
    assert len(want) > 2 and [tuple(r) for r in got] == want


def test_spells_hold_all_flagged_rows(spark, sf_small):
    flagged = live_reports.rolling_volatility(spark, sf_small).where("is_anomaly").count()
    assert live_reports.anomaly_episodes(spark, sf_small).agg(F.sum("readings")).first()[0] == flagged > 0


def test_compaction_keeps_distinct_rows_and_old_versions(spark, sf_small, scratch_dir):
    lake = load_scored_lake(spark, table_path(sf_small, "scored_readings"))
    columns = [f.name for f in LAKE.fields]
    once = compact_lake(lake, scratch_dir)
    assert once.count() == lake.select(columns).distinct().count() < lake.count()
    assert lake.select(*columns, F.to_date("event_time").alias("event_date")).distinct().exceptAll(once).count() == 0
    again = compact_lake(once, scratch_dir)
    assert again.exceptAll(once).count() == once.exceptAll(again).count() == 0
    versions = [v for v in os.listdir(scratch_dir) if v.startswith("v")]
    assert len(versions) == 2
    assert compact_lake(load_scored_lake(spark, os.path.join(scratch_dir, "none")), os.path.join(scratch_dir, "empty")).count() == 0


def test_percentiles_and_gaps_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(str(k), float(v), bool(live)) for k in range(3) for v, live in zip(np.round(rng.normal(k, 2, 300), 2), rng.random(300) < 0.4)]
    rows += [("lone", 1.0, True)]
    df = spark.createDataFrame(rows, "k string, v double, live boolean")
    got = reports.exact_percentiles(df, "k", "v", {"a": 0.1, "b": 0.5, "c": 0.9}, chunk_rows=50).collect()
    for r in got:
        assert [r.a, r.b, r.c] == pytest.approx(np.percentile([v for k, v, _ in rows if k == r.k], [10, 50, 90]))
    gaps = {r.k: r.gap for r in reports.distribution_gap(df, "k", "v", chunk_rows=50).collect()}
    assert len(got) == len(gaps) == 4 and gaps["lone"] is None
    for key in "012":
        a, b = (np.sort([v for k, v, live in rows if k == key and live == side]) for side in (True, False))
        at = np.concatenate([a, b])
        assert gaps[key] == pytest.approx(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def test_drift_report_has_every_feature(spark, sf_tiny):
    rows = quality.feature_drift_report(spark, sf_tiny).orderBy("position").collect()
    assert [r.feature for r in rows] == SEQUENCE_FEATURES
    assert all(0 <= r.distribution_gap <= 1 and r.history_std is not None for r in rows)


def test_forecast_errors_cover_all_sequences(spark, sf_tiny):
    rows = models.forecast_error_by_city(spark, sf_tiny).collect()
    assert sum(r.sequences for r in rows) == models.training_sequences(spark, sf_tiny).count()
    assert all(r.p10_error <= r.median_error <= r.p90_error and r.mean_absolute_error >= abs(r.mean_error) - 1e-9 for r in rows)


def test_unplaced_cities(spark):
    stations = spark.createDataFrame([(1, "A", 1.0, 2.0), (2, "B", None, 3.0), (3, "C", 5.0, 6.0), (4, "C", 7.0, 8.0), (5, "O", 0.0, 0.0)],
                                     "station_id bigint, city string, lat double, lon double")
    cities = spark.createDataFrame([(c,) for c in ["A", "B", "B", "C", "O", "a", None]], "city string")
    got = sorted(tuple(r) for r in live.unplaced_cities(cities, stations).collect())
    assert got == [("B", 2, 1, 0.0, 0.0, True), ("C", 1, 2, 5.0, 6.0, False), ("a", 1, 0, 0.0, 0.0, True)]


def test_station_report_reads_both_lakes(spark, sf_tiny):
    lake = read_table(spark, sf_tiny, "scored_readings").groupBy("city").count()
    rows = live_reports.station_match_report(spark, sf_tiny)
    assert rows.join(lake, "city").where("readings < count").count() == 0
