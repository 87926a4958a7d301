"""Reference SQL (DuckDB dialect) for the streaming jobs whose final result is a plain table."""

# Landing every topic: one row per message key, stored copies counted once, bytes untouched.
READ_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM weather_messages
"""

# Appending the lake: every stored row exactly as often as it is stored.
APPEND_LAKE_STREAM_SQL = "SELECT * FROM scored_readings"

from skypulse.plans.feed_sql import PARSE_MESSAGES_V2_SQL

# The restartable window summary, stated for the whole table in one batch: per 5-minute window
# (aligned to the epoch) and city, mean and sample deviation of temperature, count and the flag.
RESUME_WINDOW_STREAM_SQL = f"""
WITH parsed AS ({PARSE_MESSAGES_V2_SQL}),
r AS (SELECT *, to_timestamp(floor(epoch_us(event_time) / 300000000) * 300)::TIMESTAMP AS window_start
      FROM parsed WHERE event_time IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
g AS (SELECT window_start, city, avg(temperature) AS avg_temp,
             coalesce(stddev_samp(temperature), 0.0) AS temp_volatility, count(*)::BIGINT AS events_processed
      FROM r GROUP BY window_start, city)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, city, avg_temp, temp_volatility,
       events_processed, round(temp_volatility, 9) > 1.0 AS is_anomaly
FROM g
"""
