"""Schemas of the feed payloads, the scored lake and the historical table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# First-generation payload: no coordinates or time parts; pressure and cloud are integers.
PAYLOAD_V1 = _fields([
    ("city", StringType()), ("temperature", DoubleType()), ("humidity", DoubleType()),
    ("pressure", IntegerType()), ("wind_speed", DoubleType()), ("cloud", IntegerType()),
    ("weather", StringType()), ("timestamp", StringType()),
])

# Second generation: adds coordinates, month and hour; pressure and cloud stay integers.
PAYLOAD_V2 = _fields([
    ("city", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("temperature", DoubleType()), ("humidity", DoubleType()), ("pressure", IntegerType()),
    ("wind_speed", DoubleType()), ("cloud", IntegerType()), ("weather", StringType()),
    ("timestamp", StringType()), ("month", IntegerType()), ("hour", IntegerType()),
])

# Third generation: as the second, with pressure and cloud read as doubles.
PAYLOAD_V3 = _fields([
    ("city", StringType()), ("latitude", DoubleType()), ("longitude", DoubleType()),
    ("temperature", DoubleType()), ("humidity", DoubleType()), ("pressure", DoubleType()),
    ("wind_speed", DoubleType()), ("cloud", DoubleType()), ("weather", StringType()),
    ("timestamp", StringType()), ("month", IntegerType()), ("hour", IntegerType()),
])

PAYLOADS = {"v1": PAYLOAD_V1, "v2": PAYLOAD_V2, "v3": PAYLOAD_V3}
TOPICS = {"v1": "readings_v1", "v2": "readings_v2", "v3": "readings_v3"}

# Landed topic messages: one row per (topic, partition, offset).
MESSAGES = StructType([
    StructField("kafka_offset", LongType(), True),
    StructField("topic", StringType(), True),
    StructField("kafka_partition", IntegerType(), True),
    StructField("kafka_ts", TimestampType(), True),
    StructField("value", BinaryType(), True),
])

# The sequence-scored lake, as the live sequence job writes it.
LAKE = _fields([
    ("city", StringType()), ("timestamp", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("temperature", DoubleType()), ("humidity", DoubleType()),
    ("pressure", DoubleType()), ("wind_speed", DoubleType()), ("cloud", DoubleType()),
    ("predicted_pm2_5", DoubleType()), ("buffer_status", StringType()),
])
LAKE_COLUMNS = [f.name for f in LAKE.fields]
LAKE_NUMERIC = [f.name for f in LAKE.fields if isinstance(f.dataType, DoubleType)]

# Historical weather table.
HISTORY = _fields([
    ("country", StringType()), ("location_name", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("last_updated", StringType()), ("temperature_celsius", DoubleType()),
    ("feels_like_celsius", DoubleType()), ("humidity", IntegerType()), ("pressure_mb", DoubleType()),
    ("wind_kph", DoubleType()), ("cloud", IntegerType()), ("visibility_km", DoubleType()),
    ("uv_index", DoubleType()), ("condition_text", StringType()), ("air_quality_pm2_5", DoubleType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# The nine sequence-model features in model order, with the live (stream) names.
SEQUENCE_FEATURES = [
    "latitude", "longitude", "month", "hour", "temperature", "humidity", "pressure", "wind_speed", "cloud",
]
# The same nine features under their historical names.
HISTORY_SEQUENCE_FEATURES = [
    "latitude", "longitude", "month", "hour", "temperature_celsius", "humidity", "pressure_mb", "wind_kph", "cloud",
]
# Stream name -> history name for the measurements that differ.
STREAM_TO_HISTORY = {"temperature": "temperature_celsius", "pressure": "pressure_mb", "wind_speed": "wind_kph"}
