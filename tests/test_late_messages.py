"""Late arrivals and repeated messages in the live jobs, and models that other sessions load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from skypulse.plans import models, streams
from skypulse.session import new_version, read_table, table_path
from skypulse.sources.lake import load_scored_lake
from skypulse.sources.messages import MESSAGE_KEY, one_copy_each, read_messages_stream
from skypulse.streaming import jobs as J


def test_older_messages_of_a_later_run_arrive(spark, sf_tiny, scratch_dir):
    rows = read_table(spark, sf_tiny, "weather_messages").dropDuplicates(MESSAGE_KEY).cache()
    middle = rows.agg(F.expr("percentile_approx(kafka_ts, 0.5)")).scalar()
    source, lake, checkpoint = (os.path.join(scratch_dir, n) for n in ("source", "lake", "checkpoint"))
    for part in (rows.where(F.col("kafka_ts") >= middle), rows.where(F.col("kafka_ts") < middle), rows.limit(50)):
        part.write.mode("append").parquet(source)
        J.finish(J.land_messages(read_messages_stream(spark, source), lake, checkpoint, trigger="availableNow"))
    landed = one_copy_each(spark.read.parquet(lake))
    assert landed.count() == rows.count() == landed.select(MESSAGE_KEY).distinct().count()


def test_late_copies_leave_the_buffers_alone(spark, sf_tiny, scratch_dir):
    rows = read_table(spark, sf_tiny, "weather_messages").where("topic = 'readings_v3'").dropDuplicates(MESSAGE_KEY).cache()
    source, lake, checkpoint = (os.path.join(scratch_dir, n) for n in ("source", "lake", "checkpoint"))
    seen = []
    for part in (rows, rows.limit(300)):
        part.write.mode("append").parquet(source)
        J.finish(J.keyed_buffer_query(J.messages_stream(spark, source, "v3", once=True), lake, checkpoint, trigger="availableNow"))
        seen.append(spark.read.parquet(lake).count())
    assert seen[0] == seen[1] > 0


def test_fan_out_lake_holds_every_scored_row(spark, sf_tiny):
    sinks = {r.sink: r.rows for r in streams.stream_fan_out(spark, sf_tiny).collect()}
    assert sinks["lake"] == streams.stream_boosted_scoring(spark, sf_tiny).count()


def test_other_sessions_find_the_model(spark, sf_tiny):
    """The path holds nothing of the application that trained the model."""
    base = models.model_dir(spark, sf_tiny, "forest")
    assert spark.sparkContext.getCheckpointDir().rpartition("/")[2] not in base
    assert new_version(spark, base).startswith(base)


def test_an_empty_lake_folder_has_no_rows(spark, scratch_dir):
    path = os.path.join(scratch_dir, "scored_readings.parquet")
    os.makedirs(path)
    assert load_scored_lake(spark, path).count() == 0
