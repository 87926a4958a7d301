"""Reference SQL (DuckDB dialect) for the data-quality reports, used to test the Spark jobs."""

from skypulse.plans.live_reports_sql import _LAKE

# Newest event per city, lag behind the lake's newest event, rows in the last hour.
LAKE_FRESHNESS_BY_CITY_SQL = "WITH " + _LAKE + """
SELECT city, max(event_time) AS newest_event,
       (epoch_us((SELECT max(event_time) FROM lake WHERE city IS NOT NULL))
        - epoch_us(max(event_time))) / 1e6 AS lag_seconds,
       count(*) FILTER (WHERE event_time >= (SELECT max(event_time) FROM lake WHERE city IS NOT NULL)
                        - INTERVAL 1 HOUR)::BIGINT AS recent_rows
FROM lake WHERE city IS NOT NULL GROUP BY city
"""
