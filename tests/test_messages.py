"""Decoding of messages with wrong types, and those set aside. All messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from skypulse.plans import streams
from skypulse.session import read_table
from skypulse.sources.messages import MESSAGE_KEY, parse_messages
from skypulse.streaming import jobs as J

GOOD = {"city": "Oslo", "latitude": 59.9, "longitude": 10, "temperature": 3.5, "humidity": 80, "pressure": 1012, "wind_speed": 4.0, "cloud": 40,
        "weather": "rain", "timestamp": "2026-03-01T12:00:00.1234567+00:00", "month": 3, "hour": 12}


def _said(**changes) -> bytes:
    return json.dumps({**GOOD, **changes}).encode()


def _table(spark, values, topic="readings_v3"):
    rows = [(k, topic, 0, dt.datetime(2026, 3, 1, 12), bytearray(v)) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_offset bigint, topic string, kafka_partition int, kafka_ts timestamp, value binary")


def test_a_wrong_type_nulls_its_own_column(spark):
    changes = [{"city": 123}, {"temperature": "3.5"}, {"temperature": "NaN"}, {"humidity": True}, {"month": 3.5}, {"hour": "12"}, {"cloud": None},
               {"weather": {"main": "rain"}}, {"latitude": [1]}, {"month": 3_000_000_000}]
    got = parse_messages(_table(spark, [_said(**c) for c in changes])).orderBy("kafka_offset").collect()
    for row, change in zip(got, changes):
        (field,) = change
        assert {f for f in GOOD if row[f] is None} == {field}
    whole = parse_messages(_table(spark, [_said(pressure=1012.5), _said(temperature=float("nan"))]), "v2").orderBy("kafka_offset").collect()
    assert whole[0].pressure is None and whole[0].cloud == 40 and whole[1].temperature != whole[1].temperature
    assert whole[0].event_time == dt.datetime(2026, 3, 1, 12, 0, 0, 123456)


@pytest.mark.parametrize("value", [b"", b"null", b"[]", b'"x"', b"{'city': 'Oslo'}", _said() + b" more", _said() + _said(), _said() + b"," + _said(),
                                   _said() + b"]", _said()[:-1], _said().replace(b"Oslo", b"\xff\xfe")])
def test_what_is_no_object_has_nulls(spark, value):
    row = parse_messages(_table(spark, [value])).first()
    assert row.kafka_offset == 0 and all(row[f] is None for f in [*GOOD, "event_time"])


def test_reasons(spark):
    told = lambda values, topic: [(r.reason, r.fields) for r in J.rejected_messages(_table(spark, values, topic)).orderBy("kafka_offset").collect()]
    odd = [_said(), b"{", _said(city=None, timestamp="soon", cloud="x"), _said(weather=None), _said(wind_speed=float("nan"))]
    assert told(odd, "readings_v3") == [("unreadable", ""), ("incomplete", "city, cloud, timestamp"), ("incomplete", "wind_speed")]
    assert told([_said(city=None, latitude=None), _said(pressure=1.5)], "readings_v1") == [("incomplete", "pressure")]
    assert told([_said(latitude=None), _said(timestamp="soon")], "readings_v2") == [("incomplete", "latitude")]


def test_every_message_is_scored_or_set_aside(spark, sf_tiny, scratch_dir):
    run = os.path.join(scratch_dir, "quarantine")
    rejected = streams.quarantine_messages(spark, sf_tiny, run)
    keys = rejected.select(MESSAGE_KEY).collect()
    assert streams.quarantine_messages(spark, sf_tiny, run).count() == len(keys) == len(set(keys)) > 0
    raw = read_table(spark, sf_tiny, "weather_messages")
    scored = {("readings_v3", *r) for r in J.complete_sequence_readings(raw.where("topic = 'readings_v3'")).select("kafka_partition", "kafka_offset").collect()}
    for topic, generation, features in (("readings_v1", "v1", J.FOREST_FEATURES), ("readings_v2", "v2", J.BOOSTED_FEATURES)):
        usable = J.complete(parse_messages(raw.where(F.col("topic") == topic), generation), features)
        scored |= {(topic, *r) for r in usable.select("kafka_partition", "kafka_offset").collect()}
    everything = {tuple(r) for r in read_table(spark, sf_tiny, "weather_messages").select(MESSAGE_KEY).collect()}
    assert scored.isdisjoint(map(tuple, keys)) and scored | set(map(tuple, keys)) == everything


def test_a_late_row_counts_while_its_window_is_open(spark, scratch_dir):
    """The second batch comes behind the watermark, but one of its rows belongs to a window that is still open."""
    source = os.path.join(scratch_dir, "source")
    at = lambda minute: _said(timestamp=f"2026-03-01T12:{minute:02d}:00+00:00", pressure=1012)
    for k, minutes in enumerate([[1, 14], [3, 4, 16], [1]]):
        rows = _table(spark, [at(m) for m in minutes], "readings_v2").withColumn("kafka_offset", F.col("kafka_offset") + 10 * k)
        rows.coalesce(1).write.mode("append").parquet(source)
        streams.resume_window_query(spark, source, os.path.join(scratch_dir, "windows"), os.path.join(scratch_dir, "checkpoint"))
    got = {r.window_start.minute: r.events_processed for r in streams.read_final_windows(spark, os.path.join(scratch_dir, "windows")).collect()}
    assert got == {0: 3, 10: 1, 15: 1}
