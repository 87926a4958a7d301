"""Reference SQL (DuckDB dialect) for the feed jobs, used to test the Spark jobs."""

# One flat reading per successful fetch whose body is a JSON object; numbers sent as text count,
# pressure and cloud truncated toward zero, event time as UTC text with six fraction digits.
FLATTEN_API_PAYLOADS_SQL = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) AS copy FROM api_responses
  ) WHERE copy = 1 AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body::JSON) = 'OBJECT'
)
SELECT fetch_id, city,
       TRY_CAST(json_extract_string(body, '$.coord.lat') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS longitude,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE)) AS INTEGER) AS pressure,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(body, '$.clouds.all') AS DOUBLE)) AS INTEGER) AS cloud,
       json_extract_string(body, '$.weather[0].main') AS weather,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS timestamp,
       month(timezone('UTC', fetched_at))::INT AS month,
       hour(timezone('UTC', fetched_at))::INT AS hour
FROM f
"""

# Decoding topic messages: one row per message key; text that is not UTF-8 or not a JSON object
# nulls every payload field; a field of the wrong JSON type is null on its own; event time is
# ISO-8601 with an offset or Z, in UTC.
_STRING = "CASE WHEN json_type(js, '$.{f}') = 'VARCHAR' THEN json_extract_string(js, '$.{f}') END AS {f}"
_DOUBLE = ("CASE WHEN json_type(js, '$.{f}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
           "THEN json_extract_string(js, '$.{f}')::DOUBLE END AS {f}")
_INT = ("CASE WHEN json_type(js, '$.{f}') IN ('BIGINT', 'UBIGINT') "
        "THEN TRY_CAST(json_extract_string(js, '$.{f}') AS INTEGER) END AS {f}")
_EVENT_TIME = r"""CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) END AS event_time"""


def parse_sql(topic: str, fields, keep) -> str:
    kinds = {"s": _STRING, "d": _DOUBLE, "i": _INT}
    cols = ",\n    ".join(kinds[k].format(f=f) for f, k in fields)
    names = ", ".join(f for f, _ in fields)
    return f"""
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM weather_messages
           WHERE topic = '{topic}'),
t AS (SELECT kafka_partition, kafka_offset, kafka_ts, try(decode(value)) AS txt FROM m),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                     THEN txt::JSON END AS js FROM t),
p AS (
  SELECT {', '.join(keep)},
    {cols}
  FROM j
)
SELECT {', '.join(keep)}, {names}, {_EVENT_TIME} FROM p
"""


PARSE_MESSAGES_V1_SQL = parse_sql("readings_v1", [
    ("city", "s"), ("temperature", "d"), ("humidity", "d"), ("pressure", "i"), ("wind_speed", "d"),
    ("cloud", "i"), ("weather", "s"), ("timestamp", "s")], ["kafka_partition", "kafka_offset"])
PARSE_MESSAGES_V2_SQL = parse_sql("readings_v2", [
    ("city", "s"), ("latitude", "d"), ("longitude", "d"), ("temperature", "d"), ("humidity", "d"),
    ("pressure", "i"), ("wind_speed", "d"), ("cloud", "i"), ("weather", "s"), ("timestamp", "s"),
    ("month", "i"), ("hour", "i")], ["kafka_partition", "kafka_offset"])
PARSE_MESSAGES_V3_SQL = parse_sql("readings_v3", [
    ("city", "s"), ("latitude", "d"), ("longitude", "d"), ("temperature", "d"), ("humidity", "d"),
    ("pressure", "d"), ("wind_speed", "d"), ("cloud", "d"), ("weather", "s"), ("timestamp", "s"),
    ("month", "i"), ("hour", "i")], ["kafka_partition", "kafka_offset", "kafka_ts"])

_READING_ORDER = "event_time, kafka_ts, kafka_partition, kafka_offset"

# Per city of the live feed: readings, readings flagged by the five-reading volatility rule and
# the largest volatility.
VOLATILITY_FLAGS_SQL = f"""
WITH parsed AS ({PARSE_MESSAGES_V3_SQL}),
r AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t FROM parsed
      WHERE city IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT city, CASE WHEN count(t) OVER w >= 2 THEN stddev_samp(t) OVER w ELSE 0.0 END AS vol FROM r
      WINDOW w AS (PARTITION BY city ORDER BY {_READING_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT city, count(*)::BIGINT AS readings, count(*) FILTER (WHERE round(vol, 9) > 1.0)::BIGINT AS flagged,
       max(vol) AS max_volatility
FROM v GROUP BY city
"""

# For every complete reading, the up to ten complete readings of its city ending at it.
TRAILING_SEQUENCES_SQL = f"""
WITH parsed AS ({PARSE_MESSAGES_V3_SQL}),
c AS (SELECT * FROM parsed
      WHERE city IS NOT NULL AND event_time IS NOT NULL AND month IS NOT NULL AND hour IS NOT NULL
        AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
        AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)
        AND pressure IS NOT NULL AND NOT isnan(pressure) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
        AND cloud IS NOT NULL AND NOT isnan(cloud)),
n AS (SELECT kafka_partition, kafka_offset, city,
             list([latitude, longitude, month::DOUBLE, hour::DOUBLE, temperature, humidity, pressure, wind_speed,
                   cloud]) OVER (PARTITION BY city ORDER BY {_READING_ORDER}
                                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sequence
      FROM c)
SELECT kafka_partition, kafka_offset, city, len(sequence)::INT AS fill, sequence FROM n
"""
