"""Reference SQL (DuckDB dialect) for the model inputs, used to test the Spark jobs."""

from skypulse.plans.history_reports_sql import _HIST

_ORDER = ("observed_at NULLS FIRST, country NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, "
          "last_updated NULLS FIRST, temperature_celsius NULLS FIRST, feels_like_celsius NULLS FIRST, "
          "humidity NULLS FIRST, pressure_mb NULLS FIRST, wind_kph NULLS FIRST, cloud NULLS FIRST, "
          "visibility_km NULLS FIRST, uv_index NULLS FIRST, condition_text NULLS FIRST, "
          "air_quality_pm2_5 NULLS FIRST")

# Every run of ten consecutive complete rows of a location, labelled with the next row's PM2.5.
TRAINING_SEQUENCES_SQL = _HIST + f""",
c AS (
  SELECT *, [latitude::DOUBLE, longitude::DOUBLE, month(observed_at)::DOUBLE, hour(observed_at)::DOUBLE,
             temperature_celsius::DOUBLE, humidity::DOUBLE, pressure_mb::DOUBLE, wind_kph::DOUBLE,
             cloud::DOUBLE] AS vec
  FROM hist
  WHERE location_name IS NOT NULL AND observed_at IS NOT NULL
    AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND temperature_celsius IS NOT NULL AND NOT isnan(temperature_celsius) AND humidity IS NOT NULL
    AND pressure_mb IS NOT NULL AND NOT isnan(pressure_mb) AND wind_kph IS NOT NULL AND NOT isnan(wind_kph)
    AND cloud IS NOT NULL AND air_quality_pm2_5 IS NOT NULL AND NOT isnan(air_quality_pm2_5)
),
n AS (
  SELECT location_name, air_quality_pm2_5 AS label,
         row_number() OVER (PARTITION BY location_name ORDER BY {_ORDER}) AS pos,
         list(vec) OVER (PARTITION BY location_name ORDER BY {_ORDER}
                         ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS features
  FROM c
)
SELECT location_name, (pos - 10)::INT AS start_position, features, label::DOUBLE AS label
FROM n WHERE len(features) = 10
"""

# Mean and population deviation of the nine features over complete history rows.
FIT_FEATURE_SCALER_SQL = _HIST + """,
r AS (
  SELECT latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude, month(observed_at)::DOUBLE AS month,
         hour(observed_at)::DOUBLE AS hour, temperature_celsius::DOUBLE AS temperature, humidity::DOUBLE AS humidity,
         pressure_mb::DOUBLE AS pressure, wind_kph::DOUBLE AS wind_speed, cloud::DOUBLE AS cloud,
         air_quality_pm2_5::DOUBLE AS label
  FROM hist
),
k AS (
  SELECT * FROM r
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND month IS NOT NULL AND hour IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND humidity IS NOT NULL AND pressure IS NOT NULL AND NOT isnan(pressure)
    AND wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND cloud IS NOT NULL
    AND label IS NOT NULL AND NOT isnan(label)
)
SELECT 'latitude' AS feature, 1 AS position, avg(latitude) AS mean, stddev_pop(latitude) AS std FROM k
UNION ALL SELECT 'longitude', 2, avg(longitude), stddev_pop(longitude) FROM k
UNION ALL SELECT 'month', 3, avg(month), stddev_pop(month) FROM k
UNION ALL SELECT 'hour', 4, avg(hour), stddev_pop(hour) FROM k
UNION ALL SELECT 'temperature', 5, avg(temperature), stddev_pop(temperature) FROM k
UNION ALL SELECT 'humidity', 6, avg(humidity), stddev_pop(humidity) FROM k
UNION ALL SELECT 'pressure', 7, avg(pressure), stddev_pop(pressure) FROM k
UNION ALL SELECT 'wind_speed', 8, avg(wind_speed), stddev_pop(wind_speed) FROM k
UNION ALL SELECT 'cloud', 9, avg(cloud), stddev_pop(cloud) FROM k
"""

# Training sequences scaled with the stored scaler statistics (a zero deviation counts as one).
SCALE_SEQUENCES_SQL = "WITH seqs AS (" + TRAINING_SEQUENCES_SQL + """),
m AS (SELECT list(value ORDER BY row_idx) AS mean FROM forecast_params WHERE tensor = 'scaler_mean'),
s AS (SELECT list(CASE WHEN value = 0 THEN 1.0 ELSE value END ORDER BY row_idx) AS std
      FROM forecast_params WHERE tensor = 'scaler_std')
SELECT location_name, start_position,
       list_transform(features, lambda step: list_transform(range(1, 10),
                                                             lambda j: (step[j] - m.mean[j]) / s.std[j])) AS scaled,
       label
FROM seqs, m, s
"""
