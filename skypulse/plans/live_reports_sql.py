"""Reference SQL (DuckDB dialect) for the live lake reports, used to test the Spark jobs.

Each constant states what one job returns, over the table `scored_readings`.
"""

# The lake with its parsed event time: ISO-8601 with an offset or Z, in UTC; anything else null.
_LAKE = r"""
lake AS (
  SELECT *,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
              THEN timezone('UTC', try_cast(timestamp AS TIMESTAMPTZ)) END AS event_time
  FROM scored_readings
)
"""

_LAKE_ORDER = ("event_time NULLS FIRST, timestamp NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, "
               "temperature NULLS FIRST, humidity NULLS FIRST, pressure NULLS FIRST, wind_speed NULLS FIRST, "
               "cloud NULLS FIRST, predicted_pm2_5 NULLS FIRST, buffer_status NULLS FIRST")

# Rolling volatility over each row and the four before it, per city, in lake order.
_VOL = _LAKE + f""",
vin AS (SELECT *, CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS t
        FROM lake WHERE event_time IS NOT NULL AND city IS NOT NULL),
vol0 AS (
  SELECT *, CASE WHEN count(t) OVER w >= 2 THEN stddev_samp(t) OVER w ELSE 0.0 END AS temp_volatility,
         row_number() OVER (PARTITION BY city ORDER BY {_LAKE_ORDER}) AS pos
  FROM vin
  WINDOW w AS (PARTITION BY city ORDER BY {_LAKE_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
vol AS (SELECT *, coalesce(round(temp_volatility, 9) > 1.0, false) AS is_anomaly FROM vol0)
"""

_LATEST = _VOL + """,
latest AS (
  SELECT city, max(event_time) AS event_time,
    arg_max(latitude, pos) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)) AS latitude,
    arg_max(longitude, pos) FILTER (WHERE longitude IS NOT NULL AND NOT isnan(longitude)) AS longitude,
    arg_max(temperature, pos) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS temperature,
    arg_max(humidity, pos) FILTER (WHERE humidity IS NOT NULL AND NOT isnan(humidity)) AS humidity,
    arg_max(wind_speed, pos) FILTER (WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed)) AS wind_speed,
    arg_max(predicted_pm2_5, pos) FILTER (WHERE predicted_pm2_5 IS NOT NULL AND NOT isnan(predicted_pm2_5))
      AS predicted_pm2_5,
    arg_max(buffer_status, pos) FILTER (WHERE buffer_status IS NOT NULL) AS buffer_status,
    arg_max(temp_volatility, pos) FILTER (WHERE temp_volatility IS NOT NULL AND NOT isnan(temp_volatility))
      AS temp_volatility,
    arg_max(is_anomaly, pos) FILTER (WHERE is_anomaly IS NOT NULL) AS is_anomaly
  FROM vol GROUP BY city
)
"""

LOAD_SCORED_LAKE_SQL = "WITH " + _LAKE + "SELECT * FROM lake"
READINGS_FOR_CITY_SQL = LOAD_SCORED_LAKE_SQL
RECENT_READINGS_SQL = "WITH " + _LAKE + """
SELECT * FROM lake WHERE event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 60 SECOND
"""

PM25_BANDS_SQL = """
SELECT CASE WHEN predicted_pm2_5 IS NULL OR isnan(predicted_pm2_5) THEN NULL
            WHEN predicted_pm2_5 < 15 THEN 'good' WHEN predicted_pm2_5 < 35 THEN 'moderate'
            ELSE 'unhealthy' END AS band,
       count(*)::BIGINT AS rows, count(DISTINCT city)::BIGINT AS cities
FROM scored_readings GROUP BY 1
"""

BUFFER_STATUS_LABELS_SQL = r"""
SELECT buffer_status,
       CASE WHEN buffer_status = 'Active LSTM Drift Inference' THEN 10
            WHEN regexp_full_match(buffer_status, 'Buffering Sequence \([1-9]/10\)')
            THEN regexp_extract(buffer_status, '\(([1-9])/', 1)::INT END AS fill,
       count(*)::BIGINT AS rows, count(*) FILTER (WHERE predicted_pm2_5 = 0.0)::BIGINT AS zero_predictions
FROM scored_readings GROUP BY buffer_status
"""

STREAM_TELEMETRY_SQL = "WITH " + _LAKE + """
SELECT count(*)::BIGINT AS total_events, max(event_time) AS latest_event,
       count(*) FILTER (WHERE event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 60 SECOND)::BIGINT
         AS recent_events
FROM lake
"""

DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM scored_readings WHERE city IS NOT NULL"

LATEST_EVENTS_SQL = "WITH " + _LAKE + """
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, city DESC NULLS LAST, timestamp DESC NULLS LAST,
         latitude DESC NULLS LAST, longitude DESC NULLS LAST, temperature DESC NULLS LAST,
         humidity DESC NULLS LAST, pressure DESC NULLS LAST, wind_speed DESC NULLS LAST, cloud DESC NULLS LAST,
         predicted_pm2_5 DESC NULLS LAST, buffer_status DESC NULLS LAST)::INT AS rank,
       event_time, city, temperature, humidity, predicted_pm2_5
FROM lake WHERE event_time IS NOT NULL
QUALIFY rank <= 5
"""

ROLLING_VOLATILITY_SQL = "WITH " + _VOL + """
SELECT city, event_time, temperature, humidity, predicted_pm2_5, buffer_status, temp_volatility, is_anomaly
FROM vol
"""

RECENT_UNSTABLE_CITIES_SQL = "WITH " + _VOL + """
SELECT city, min(event_time) AS first_flagged, count(*)::BIGINT AS flagged_rows,
       max(temp_volatility) AS max_volatility
FROM vol
WHERE is_anomaly AND event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 2 MINUTE
GROUP BY city
"""

ANOMALY_STATUS_SQL = "WITH " + _VOL + """,
f AS (SELECT city, min(event_time) AS first_flagged FROM vol
      WHERE is_anomaly AND event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 2 MINUTE GROUP BY city)
SELECT CASE WHEN count(*) > 0 THEN 'ANOMALY DETECTED' ELSE 'GOOD' END AS status,
       coalesce(string_agg(city, ', ' ORDER BY first_flagged, city), '') AS cities
FROM f
"""

LATEST_PER_CITY_SQL = "WITH " + _LATEST + "SELECT * FROM latest"

SNAPSHOT_GAUGES_SQL = "WITH " + _LATEST + """
SELECT avg(temperature) AS avg_temperature, avg(predicted_pm2_5) AS avg_pm2_5, avg(humidity) AS avg_humidity,
       avg(temp_volatility) AS avg_volatility, avg(temp_volatility) - 0.5 AS volatility_delta
FROM latest
"""

BUFFER_STATUS_SUMMARY_SQL = "WITH " + _LATEST + """,
s AS (SELECT CASE WHEN count(*) = 1 THEN max(buffer_status) ELSE 'Mixed' END AS summary FROM latest)
SELECT summary, coalesce(contains(summary, 'Buffering'), false) AS warming_up FROM s
"""

TREND_TAIL_SQL = "WITH " + _VOL + f"""
SELECT row_number() OVER (ORDER BY event_time, city, {_LAKE_ORDER.replace('event_time NULLS FIRST, ', '')}, pos)::INT
         AS position, event_time, city, predicted_pm2_5, temp_volatility
FROM (SELECT * FROM vol ORDER BY event_time DESC, city DESC,
        {_LAKE_ORDER.replace('event_time NULLS FIRST, ', '').replace('NULLS FIRST', 'DESC NULLS LAST')}, pos DESC
      LIMIT 300) t
"""

MAP_POINT_WEIGHTS_SQL = "WITH " + _LATEST + """
SELECT city, latitude, longitude, is_anomaly, predicted_pm2_5,
       CASE WHEN is_anomaly THEN 25.0 ELSE predicted_pm2_5 + 5 END AS weight
FROM latest
"""

LATEST_WITH_COORDINATES_SQL = "WITH " + _LATEST + """,
st0 AS (SELECT city, arg_min({'lat': lat, 'lon': lon}, station_id) AS s FROM stations GROUP BY city),
st AS (SELECT city, s.lat AS lat, s.lon AS lon FROM st0)
SELECT l.city,
       CASE WHEN st.lat IS NOT NULL AND st.lon IS NOT NULL THEN st.lat ELSE 0.0 END AS lat,
       CASE WHEN st.lat IS NOT NULL AND st.lon IS NOT NULL THEN st.lon ELSE 0.0 END AS lon,
       l.predicted_pm2_5, l.predicted_pm2_5 AS weight
FROM latest l LEFT JOIN st ON st.city = l.city
"""

# The live header as text: separated total, newest time of day, recent count, one-decimal means.
FORMATTED_METRICS_SQL = "WITH " + _LATEST + """,
t AS (SELECT count(*) AS total, max(event_time) AS newest,
             count(*) FILTER (WHERE event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 60 SECOND) AS recent
      FROM lake),
g AS (SELECT avg(temperature) AS temp, avg(predicted_pm2_5) AS pm FROM latest)
SELECT format('{:,}', t.total) AS total_events,
       coalesce(strftime(t.newest, '%H:%M:%S'), 'N/A') AS latest_time,
       t.recent::VARCHAR AS recent_events,
       coalesce(printf('%.1f', round_even(g.temp, 1)), 'N/A') AS avg_temperature,
       coalesce(printf('%.1f', round_even(g.pm, 1)), 'N/A') AS avg_pm2_5
FROM t, g
"""

# The one-row live status for the selection All: telemetry, gauges, alert and model status.
LIVE_STATUS_REPORT_SQL = "WITH " + _LATEST + """,
t AS (SELECT count(*)::BIGINT AS total_events, max(event_time) AS latest_event,
             count(*) FILTER (WHERE event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 60 SECOND)::BIGINT
               AS recent_events FROM lake),
g AS (SELECT avg(temperature) AS avg_temperature, avg(predicted_pm2_5) AS avg_pm2_5, avg(humidity) AS avg_humidity,
             avg(temp_volatility) AS avg_volatility, avg(temp_volatility) - 0.5 AS volatility_delta FROM latest),
f AS (SELECT city, min(event_time) AS first_flagged FROM vol
      WHERE is_anomaly AND event_time >= (SELECT max(event_time) FROM lake) - INTERVAL 2 MINUTE GROUP BY city),
a AS (SELECT CASE WHEN count(*) > 0 THEN 'ANOMALY DETECTED' ELSE 'GOOD' END AS status,
             coalesce(string_agg(city, ', ' ORDER BY first_flagged, city), '') AS cities FROM f),
b AS (SELECT CASE WHEN count(*) = 1 THEN max(buffer_status) ELSE 'Mixed' END AS summary FROM latest)
SELECT t.*, g.*, a.*, b.summary, coalesce(contains(b.summary, 'Buffering'), false) AS warming_up
FROM t, g, a, b
"""
