"""Feed parsing cases, batch-versus-stream equality and the chunked trailing windows."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from skypulse.functions import clamp_non_negative, humidity_zone, parse_event_time, pm25_band
from skypulse.operators.ordered import HALO, OrderKey, trailing_window, with_halo, with_positions
from skypulse.plans import streams
from skypulse.sources.messages import parse_messages


def _messages(spark, payloads):
    rows = [Row(kafka_offset=i, topic="readings_v3", kafka_partition=0, kafka_ts=None, value=bytearray(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_offset bigint, topic string, kafka_partition int, "
                                       "kafka_ts timestamp, value binary")


def test_parse_keeps_good_fields_and_nulls_bad_ones(spark):
    # Made-up payloads, including broken ones.
    good = json.dumps({"city": " Köln ", "temperature": 1013, "pressure": 1012.5, "cloud": "x",
                       "timestamp": "2024-01-01T05:30:00.123456+05:30", "extra": 1}).encode()
    payloads = [good, b"{bad", b"[]", b"null", b'{"city": "A", "temperature": NaN}',
                b'{"city": "\xff\xfe"}', b'{"city": "B", "timestamp": "2024-01-01T00:00:00Z"}']
    out = {r.kafka_offset: r for r in parse_messages(_messages(spark, payloads), "v3").collect()}
    assert out[0].city == " Köln " and out[0].temperature == 1013.0 and out[0].pressure == 1012.5
    assert out[0].cloud is None
    assert str(out[0].event_time) == "2024-01-01 00:00:00.123456"
    for bad in (1, 2, 3, 5):
        assert out[bad].city is None and out[bad].temperature is None and out[bad].event_time is None
    assert np.isnan(out[4].temperature)
    assert str(out[6].event_time) == "2024-01-01 00:00:00"
    v2 = {r.kafka_offset: r for r in parse_messages(_messages(spark, payloads), "v2").collect()}
    assert v2[0].pressure is None


def test_scalar_functions(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 30.0, 31.0, 60.0, 85.0, 100.0, 101.0, None]], "h double")
    zones = [r.z for r in df.select(humidity_zone("h").alias("z")).collect()]
    assert zones == [None, "Dry (<30%)", "Dry (<30%)", "Moderate (30-60%)", "Moderate (30-60%)",
                     "Humid (60-85%)", "Very Humid (>85%)", None, None]
    p = spark.createDataFrame([(v,) for v in [14.99, 15.0, 34.99, 35.0, None, float("nan")]], "p double")
    assert [r.b for r in p.select(pm25_band("p").alias("b")).collect()] == [
        "good", "moderate", "moderate", "unhealthy", None, None]
    c = spark.createDataFrame([(v,) for v in [-0.1, 0.0, 7.5, None]], "p double")
    assert [r.c for r in c.select(clamp_non_negative("p").alias("c")).collect()] == [0.0, 0.0, 7.5, None]
    t = spark.createDataFrame([("junk",), ("2024-01-01T00:00:00+00:00",), ("2026-02-30T25:61:00+00:00",)], "s string")
    got = [r.t for r in t.select(parse_event_time("s").alias("t")).collect()]
    assert got[0] is None and got[2] is None and str(got[1]) == "2024-01-01 00:00:00"


def time_bucket(ts, seconds):
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("long")


def test_halo_windows_equal_a_window_over_the_whole_key(spark):
    # Made-up readings: one busy key spread over many one-second chunks, one sparse key.
    rows = [("hot", i, float(i % 7)) for i in range(200)] + [("cold", i * 37, float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "k string, t long, v double").withColumn(
        "ts", F.timestamp_seconds("t"))
    order = [OrderKey("ts")]
    ctx = with_halo(df, ["k"], order, time_bucket("ts", 3), 5)
    got = ctx.withColumn("s", F.sum("v").over(trailing_window(["k"], order, 5))).filter(~F.col(HALO))
    from pyspark.sql import Window

    want = df.withColumn("s", F.sum("v").over(Window.partitionBy("k").orderBy("ts").rowsBetween(-4, 0)))
    assert sorted((r.k, r.t, r.s) for r in got.collect()) == sorted((r.k, r.t, r.s) for r in want.collect())
    pos = with_positions(df, ["k"], order, time_bucket("ts", 5))
    want_pos = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy("ts")))
    assert sorted((r.k, r.t, r.position) for r in pos.collect()) == sorted((r.k, r.t, r.p) for r in want_pos.collect())


def test_stream_sequence_scoring_equals_backfill(spark, sf_tiny):
    live = {(r.kafka_partition, r.kafka_offset): r for r in streams.stream_sequence_scoring(spark, sf_tiny).collect()}
    back = {(r.kafka_partition, r.kafka_offset): r for r in streams.backfill_sequence_scores(spark, sf_tiny).collect()}
    assert live.keys() == back.keys()
    for k, row in live.items():
        other = back[k]
        assert row.buffer_status == other.buffer_status
        assert abs(row.predicted_pm2_5 - other.predicted_pm2_5) < 1e-9
        assert row.predicted_pm2_5 >= 0.0
        if row.buffer_status.startswith("Buffering"):
            assert row.predicted_pm2_5 == 0.0


def test_append_lake_lands_every_row_once(spark, sf_tiny):
    cols = ["city", "timestamp", "temperature", "predicted_pm2_5", "buffer_status"]
    landed = sorted(map(tuple, streams.append_lake_stream(spark, sf_tiny).select(*cols).collect()), key=repr)
    source = sorted(map(tuple, spark.read.parquet(f"{sf_tiny}/scored_readings.parquet").select(*cols).collect()),
                    key=repr)
    assert landed == source


def test_replayed_batch_adds_no_rows(spark, scratch_dir):
    from skypulse.sources.sinks import read_batch_folders, write_batch_folder

    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    write_batch_folder(df, 3, f"{scratch_dir}/lake")
    write_batch_folder(df, 3, f"{scratch_dir}/lake")
    write_batch_folder(df.limit(0), 4, f"{scratch_dir}/lake")
    back = read_batch_folders(spark, f"{scratch_dir}/lake")
    assert back.count() == 2 and {r.batch_id for r in back.collect()} == {3}
