"""Reference SQL (DuckDB dialect) for the historical reports, used to test the Spark jobs.

Each constant states what one job returns, over the table `history_readings`.
"""

# The history with its parsed observation time: `yyyy-MM-dd HH:mm` only, anything else null.
_HIST = r"""
WITH hist AS (
  SELECT *,
         CASE WHEN regexp_full_match(last_updated, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
              THEN try_strptime(last_updated, '%Y-%m-%d %H:%M') END AS observed_at
  FROM history_readings
)
"""

LOAD_HISTORY_SQL = _HIST + "SELECT * FROM hist"

FOREST_TRAINING_ROWS_SQL = _HIST + """
SELECT * FROM (
  SELECT temperature_celsius::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         pressure_mb::DOUBLE AS pressure, wind_kph::DOUBLE * 1.0 AS wind_speed,
         cloud::DOUBLE AS cloud, air_quality_pm2_5::DOUBLE AS label
  FROM hist) t
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)
  AND pressure IS NOT NULL AND NOT isnan(pressure) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
  AND cloud IS NOT NULL AND NOT isnan(cloud) AND label IS NOT NULL AND NOT isnan(label)
"""

BOOSTED_TRAINING_ROWS_SQL = _HIST + """
SELECT * FROM (
  SELECT latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
         month(observed_at)::DOUBLE AS month, hour(observed_at)::DOUBLE AS hour,
         temperature_celsius::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         pressure_mb::DOUBLE AS pressure, wind_kph::DOUBLE AS wind_speed,
         cloud::DOUBLE AS cloud, air_quality_pm2_5::DOUBLE AS label
  FROM hist) t
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND month IS NOT NULL AND hour IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)
  AND pressure IS NOT NULL AND NOT isnan(pressure) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
  AND cloud IS NOT NULL AND NOT isnan(cloud) AND label IS NOT NULL AND NOT isnan(label)
"""

WIND_HISTOGRAM_SQL = """
WITH v AS (SELECT wind_kph AS x FROM history_readings WHERE wind_kph IS NOT NULL AND NOT isnan(wind_kph)),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 40.0 AS width FROM v),
b AS (SELECT CASE WHEN s.width > 0 THEN least(floor((x - s.lo) / s.width)::INT + 1, 40) ELSE 1 END AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT g.bin::INT AS bin, s.lo + (g.bin - 1) * s.width AS bin_start, s.lo + g.bin * s.width AS bin_end,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM range(1, 41) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0
"""

TEMPERATURE_DENSITY_GRID_SQL = """
SELECT floor(latitude / 10)::INT AS cell_lat, floor(longitude / 10)::INT AS cell_lon,
       count(*)::BIGINT AS rows, sum(temperature_celsius) AS temperature_sum,
       avg(temperature_celsius) AS temperature_mean
FROM history_readings
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temperature_celsius IS NOT NULL
GROUP BY 1, 2
"""

FEELS_LIKE_GAP_SQL = """
SELECT temperature_celsius, feels_like_celsius, humidity, feels_like_celsius - temperature_celsius AS gap
FROM history_readings
WHERE temperature_celsius IS NOT NULL AND feels_like_celsius IS NOT NULL
"""

ORDERED_READINGS_SQL = _HIST + """
SELECT row_number() OVER (ORDER BY location_name NULLS LAST, observed_at NULLS LAST, country NULLS LAST,
         latitude NULLS LAST, longitude NULLS LAST, last_updated NULLS LAST, temperature_celsius NULLS LAST,
         feels_like_celsius NULLS LAST, humidity NULLS LAST, pressure_mb NULLS LAST, wind_kph NULLS LAST,
         cloud NULLS LAST, visibility_km NULLS LAST, uv_index NULLS LAST, condition_text NULLS LAST,
         air_quality_pm2_5 NULLS LAST)::BIGINT AS position,
       location_name, observed_at, temperature_celsius, air_quality_pm2_5
FROM hist
"""

TIME_FEATURES_SQL = _HIST + """
SELECT month(observed_at)::INT AS month, hour(observed_at)::INT AS hour, count(*)::BIGINT AS rows
FROM hist GROUP BY 1, 2
"""

GLOBAL_KPIS_SQL = """
SELECT count(*)::BIGINT AS total_records, count(DISTINCT country)::BIGINT AS countries,
       round_even(avg(temperature_celsius), 1) AS avg_temperature,
       round_even(avg(air_quality_pm2_5), 1) AS avg_pm2_5
FROM history_readings
"""


def _top_means(key: str, value: str, k: int, desc: bool, alias: str) -> str:
    direction = "DESC" if desc else "ASC"
    return f"""
SELECT row_number() OVER (ORDER BY m {direction}, {key})::INT AS rank, {key}, m AS {alias}
FROM (SELECT {key}, avg({value}) AS m FROM history_readings WHERE {key} IS NOT NULL GROUP BY {key}) t
WHERE m IS NOT NULL
ORDER BY m {direction}, {key} LIMIT {k}
"""


HOTTEST_COUNTRIES_SQL = _top_means("country", "temperature_celsius", 10, True, "mean_temperature")
COLDEST_COUNTRIES_SQL = _top_means("country", "temperature_celsius", 10, False, "mean_temperature")
POLLUTION_HOTSPOTS_SQL = _top_means("location_name", "air_quality_pm2_5", 15, True, "mean_pm2_5")

TOP_CONDITIONS_SQL = """
WITH c AS (SELECT condition_text AS condition, count(*) AS cnt FROM history_readings
           WHERE condition_text IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, condition LIMIT 8)
SELECT row_number() OVER (ORDER BY cnt DESC, condition)::INT AS rank, condition, cnt::BIGINT AS count,
       cnt / sum(cnt) OVER () AS share
FROM c
"""

MOST_FREQUENT_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, country)::INT AS rank, country, n::BIGINT AS rows
FROM (SELECT country, count(*) AS n FROM history_readings WHERE country IS NOT NULL GROUP BY 1
      ORDER BY n DESC, country LIMIT 10) t
"""

_TOP_COUNTRIES = """
top AS (SELECT country FROM history_readings WHERE country IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, country LIMIT 10)
"""

TOP_COUNTRY_ROWS_SQL = "WITH " + _TOP_COUNTRIES + """
SELECT country, location_name, last_updated, temperature_celsius, humidity, uv_index, air_quality_pm2_5
FROM history_readings WHERE country IN (SELECT country FROM top)
"""

UV_BOX_STATS_SQL = "WITH " + _TOP_COUNTRIES + """,
v AS (SELECT country, uv_index AS x FROM history_readings
      WHERE country IN (SELECT country FROM top) AND uv_index IS NOT NULL),
q AS (SELECT country, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY country)
SELECT q.country, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM v JOIN q USING (country)
GROUP BY q.country, q.n, q.q1, q.median, q.q3
"""

_ZONE = """CASE WHEN humidity > 0 AND humidity <= 30 THEN 'Dry (<30%)'
            WHEN humidity > 30 AND humidity <= 60 THEN 'Moderate (30-60%)'
            WHEN humidity > 60 AND humidity <= 85 THEN 'Humid (60-85%)'
            WHEN humidity > 85 AND humidity <= 100 THEN 'Very Humid (>85%)' END"""

HUMIDITY_ZONES_SQL = f"""
SELECT humidity, {_ZONE} AS zone, count(*)::BIGINT AS rows FROM history_readings GROUP BY humidity
"""

VISIBILITY_BY_HUMIDITY_ZONE_SQL = f"""
WITH z(zone_order, zone) AS (VALUES (1, 'Dry (<30%)'), (2, 'Moderate (30-60%)'), (3, 'Humid (60-85%)'),
                                   (4, 'Very Humid (>85%)')),
a AS (SELECT {_ZONE} AS zone, count(*) AS rows, avg(visibility_km) AS mean_visibility
      FROM history_readings GROUP BY 1)
SELECT z.zone_order::INT AS zone_order, z.zone, coalesce(a.rows, 0)::BIGINT AS rows, a.mean_visibility
FROM z LEFT JOIN a USING (zone)
"""
