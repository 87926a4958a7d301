"""The maintained status table equals the report over the whole lake, in any order of arrival."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skypulse.plans import live_reports, streams
from skypulse.schemas import LAKE
from skypulse.session import read_table
from skypulse.sources.lake import normalise_lake
from skypulse.streaming import jobs, live_status


def rows_by_selection(df):
    return {r.selection: tuple(r)[1:] for r in df.collect()}


def check(spark, lake_path, found, selections):
    for selection in selections:
        want = tuple(live_reports.live_status_report(spark, "", selection, lake_path=lake_path).first())
        assert found[selection] == tuple(pytest.approx(v) if isinstance(v, float) else v for v in want), selection


def test_order_batches_and_restarts_change_nothing(spark, sf_tiny, scratch_dir):
    """The lake in shuffled files, a part of it before a restart, with made-up odd rows."""
    odd = [("All", "2026-03-14T12:00:00+00:00", 1.0, None), ("No time", "soon", 2.0, 3.0), (None, "2026-03-14T12:00:00+00:00", 3.0, 1.0),
           ("Early", "1970-01-01T00:00:00+00:00", None, float("nan")), ("Early", "1970-01-01T00:00:00+00:00", None, float("nan"))]
    more = spark.createDataFrame(odd, "city string, timestamp string, temperature double, predicted_pm2_5 double")
    table = read_table(spark, sf_tiny, "scored_readings")
    rows = table.unionByName(normalise_lake(more).drop("event_time")).repartition(6, F.rand(3))
    lake = os.path.join(scratch_dir, "lake")
    rows.write.parquet(lake)
    parts = sorted(os.path.join(lake, f) for f in os.listdir(lake) if f.endswith(".parquet"))
    landing, run = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "run")
    for some in (parts[:2], parts[2:]):
        spark.read.schema(LAKE).parquet(*some).repartition(2).write.mode("append").parquet(landing)
        jobs.finish(live_status.keep_status(jobs.lake_stream(spark, landing, 1), run, "availableNow"))
    found = rows_by_selection(live_status.read_status(spark, run))
    cities = {r.city for r in rows.select("city").distinct().collect()} - {None}
    assert set(found) == cities | {"All"} and found["No time"][3] is None and found["No time"][-2] == "Mixed"
    busy = rows.groupBy("city").count().where("city is not null").orderBy(F.desc("count")).first().city
    check(spark, lake, found, ["All", "No time", "Early", busy])
    # A batch that comes again is already in.
    assert live_status.update_status(rows, 0, f"{run}/versions") is None


def test_whole_table_and_empty_lake(spark, sf_small, scratch_dir):
    found = rows_by_selection(streams.serve_live_status(spark, sf_small))
    check(spark, os.path.join(sf_small, "scored_readings.parquet"), found, ["All", min(set(found) - {"All"})])
    empty = rows_by_selection(live_status.read_status(spark, os.path.join(scratch_dir, "nothing")))
    assert list(empty) == ["All"]
    check(spark, os.path.join(scratch_dir, "nothing"), empty, ["All"])
