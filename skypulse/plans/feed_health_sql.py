"""Reference SQL (DuckDB) for the health of the message feed."""

from __future__ import annotations

from skypulse.plans.feed_sql import parse_sql

_FIELDS = [("timestamp", "s")]
_KEEP = ["kafka_partition", "kafka_offset", "kafka_ts", "js"]
_TOPICS = " UNION ALL ".join(
    f"SELECT '{topic}' AS topic, kafka_partition, kafka_offset, kafka_ts, js, event_time FROM ({parse_sql(topic, _FIELDS, _KEEP)})"
    for topic in ("readings_v1", "readings_v2", "readings_v3"))

# Per topic and partition: messages, further stored rows, offsets without a message, unreadable messages, those
# without a time, and the delay from event to arrival in seconds.
FEED_HEALTH_REPORT_SQL = f"""
WITH m AS ({_TOPICS}),
d AS (SELECT *, CASE WHEN js IS NOT NULL THEN (epoch_us(kafka_ts) - epoch_us(event_time)) / 1e6 END AS delay FROM m),
stored AS (SELECT topic, kafka_partition, count(*) AS n FROM weather_messages GROUP BY ALL)
SELECT topic, kafka_partition, count(*)::BIGINT AS messages, (any_value(n) - count(*))::BIGINT AS stored_again,
       min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       (max(kafka_offset) - min(kafka_offset) + 1 - count(*))::BIGINT AS missing_offsets,
       count(*) FILTER (WHERE js IS NULL)::BIGINT AS unreadable,
       count(*) FILTER (WHERE js IS NOT NULL AND event_time IS NULL)::BIGINT AS without_time,
       quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.99) AS p99_delay,
       count(*) FILTER (WHERE delay > 600)::BIGINT AS late
FROM d JOIN stored USING (topic, kafka_partition) GROUP BY topic, kafka_partition
"""
