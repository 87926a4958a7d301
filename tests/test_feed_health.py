"""The feed's health against its SQL, and on a few messages made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skypulse.plans import feed_health, feed_health_sql
from skypulse.session import read_table
from same_rows import assert_same_rows, duck


def test_report_equals_sql(spark, sf_small):
    found = feed_health.feed_health_report(spark, sf_small)
    assert_same_rows(found, duck(sf_small), feed_health_sql.FEED_HEALTH_REPORT_SQL)
    told = found.agg(F.sum(F.col("messages") + F.col("stored_again"))).first()[0]
    assert told == read_table(spark, sf_small, "weather_messages").count()


def test_odd_messages(spark):
    at = dt.datetime(2026, 3, 1, 12)
    rows = [(5, at, b'{"timestamp": "2026-03-01T11:59:58+00:00"}'), (5, at, b'{"timestamp": "2026-03-01T11:59:58+00:00"}'),
            (7, at, b'{"timestamp": "2026-03-01T11:00:00+00:00"}'), (8, at, b'{"timestamp": "2026-03-01T12:00:01+00:00"}'),
            (9, at, b"\xff"), (10, at, b"[]"), (12, at, b"{}"), (13, at, None)]
    table = spark.createDataFrame([("t", 0, o, ts, v and bytearray(v)) for o, ts, v in rows] + [("quiet", 1, 3, at, bytearray(b"null"))],
                                  "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary")
    out = {r.topic: tuple(r)[2:] for r in feed_health.feed_health(table).collect()}
    assert out["t"][:7] == (7, 1, 5, 13, 2, 3, 1) and out["t"][7] == 2.0 and out["t"][9] == 1
    assert out["quiet"] == (1, 0, 3, 3, 0, 1, 0, None, None, 0)
    assert feed_health.feed_health(table.limit(0)).count() == 0
