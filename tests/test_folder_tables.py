"""Streams over tables that are stored as folders of files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from skypulse.plans import streams
from skypulse.schemas import LAKE, LAKE_COLUMNS, MESSAGES, TOPICS
from skypulse.sources.messages import parse_messages
from skypulse.streaming import jobs as J


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory) -> str:
    """A data folder with readings made up for the test, each table in several files."""
    made = str(tmp_path_factory.mktemp("tables"))
    n = F.col("id")
    lake = spark.range(60).select(*[
        F.concat(F.lit(f"{f.name} "), n % 7).alias(f.name) if f.dataType.typeName() == "string" else (n / 4).alias(f.name)
        for f in LAKE.fields])
    lake.repartition(3).write.parquet(f"{made}/scored_readings.parquet")
    reading = {"city": "Oslo", "latitude": 59.9, "longitude": 10.7, "month": 1, "hour": 2, "temperature": 3.5,
               "humidity": 80.0, "pressure": 1001, "wind_speed": 4.5, "cloud": 75, "weather": "Mist",
               "timestamp": "2025-01-02T03:04:05.000006+00:00"}
    at = dt.datetime(2025, 1, 2, 3, 5)
    rows = [(n, topic, 0, at, json.dumps(reading | ({"humidity": None} if n == 7 else {})).encode())
            for topic in TOPICS.values() for n in range(20)]
    spark.createDataFrame(rows, MESSAGES).repartition(3).write.parquet(f"{made}/weather_messages.parquet")
    return made


def test_lake_stream_reads_folder(spark, folder_tables):
    want = spark.read.parquet(f"{folder_tables}/scored_readings.parquet").select(LAKE_COLUMNS)
    got = streams.append_lake_stream(spark, folder_tables)
    assert got.count() == 60 and got.exceptAll(want).isEmpty()


def test_batches_read_folder(spark, folder_tables):
    got = streams.idempotent_batch_append(spark, folder_tables)
    assert got.count() == 60 and got.where("batch_id is null or batch_id < 0").isEmpty()


def test_topics_read_folder(spark, folder_tables):
    assert streams.read_topic_messages(spark, folder_tables).count() == 60


def test_rejected_messages_read_folder(spark, folder_tables):
    got = streams.quarantine_messages(spark, folder_tables).collect()
    assert sorted((r.topic, r.kafka_offset, r.reason, r.fields) for r in got) == [
        (topic, 7, "incomplete", "humidity") for topic in sorted(TOPICS.values())]


def test_filters_leave_decoding_alone(spark, folder_tables):
    """A filter on decoded fields must not decode the message again for each field it names."""
    messages = spark.read.parquet(f"{folder_tables}/weather_messages.parquet")
    for rows in (J.complete(parse_messages(messages, "v3"), J.SEQUENCE_FEATURES), J.rejected_messages(messages)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_buffers_read_folder(spark, folder_tables):
    fills = [r.fill for r in streams.keyed_buffer_stream(spark, folder_tables).orderBy("kafka_offset").collect()]
    assert fills == [min(n, 10) for n in range(1, 20)]
