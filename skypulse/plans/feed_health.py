"""Health of the message feed: what the live jobs pass over in silence, per topic and partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skypulse.functions import parse_event_time
from skypulse.operators.reports import exact_percentiles
from skypulse.session import materialize, read_table, use_utc
from skypulse.sources.messages import json_field, json_object

LATE_SECONDS = 600  # the live windows wait this long


def feed_health(messages: DataFrame, late_seconds: float = LATE_SECONDS) -> DataFrame:
    """Lost, doubled, unreadable and late messages per topic and partition, with percentiles of the delay.

    A message is one (topic, partition, offset), however often it is stored; `stored_again` counts the further
    rows. The delay runs from the event to its arrival, over readable messages with an event time. Each message
    is reduced to a few values before any shuffle.
    """
    place = ["topic", "kafka_partition"]
    found = messages.select(*place, "kafka_offset", "kafka_ts", json_object("value").alias("object"))
    said = F.struct(F.col("object").isNotNull().alias("readable"),
                    parse_event_time(json_field(F.col("object"), "timestamp", "string")).alias("event_time"), "kafka_ts")
    once = found.select(*place, "kafka_offset", said.alias("said")).groupBy(*place, "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("said").alias("said"))
    delay = (F.unix_micros("said.kafka_ts") - F.unix_micros("said.event_time")) / 1e6
    once = materialize(once.select(*place, F.to_json(F.struct(*place)).alias("place"), "kafka_offset", "copies", "said.readable",
                                   "said.event_time", delay.alias("delay")))
    first, last, n = F.min("kafka_offset"), F.max("kafka_offset"), F.count(F.lit(1))
    counts = once.groupBy("place", *place).agg(
        n.alias("messages"), (F.sum("copies") - n).alias("stored_again"), first.alias("first_offset"), last.alias("last_offset"),
        (last - first + 1 - n).alias("missing_offsets"), F.count_if(~F.col("readable")).alias("unreadable"),
        F.count_if(F.col("readable") & F.col("event_time").isNull()).alias("without_time"),
        F.count_if(F.col("delay") > late_seconds).alias("late"))
    delays = exact_percentiles(once, "place", "delay", {"median_delay": 0.5, "p99_delay": 0.99})
    return counts.join(delays, "place", "left").select(
        *place, "messages", "stored_again", "first_offset", "last_offset", "missing_offsets", "unreadable", "without_time",
        "median_delay", "p99_delay", "late")


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost, doubled, unreadable and late messages of the whole archive, per topic and partition."""
    use_utc(spark)
    return feed_health(read_table(spark, data_dir, "weather_messages"))
