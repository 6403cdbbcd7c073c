-- The measured inputs in training and in scoring, per meter.
WITH sides AS (
    SELECT *, true AS trains FROM {{training_features}} WHERE meter_reading >= 0
    UNION ALL BY NAME
    SELECT *, false AS trains FROM {{scoring_features}}
), cells AS (
    SELECT meter, trains,
           unnest(['air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
                   'sea_level_pressure', 'wind_speed', 'age']) AS input_name,
           unnest([air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
                   sea_level_pressure, wind_speed, age])::DOUBLE AS value
    FROM sides
), ranges AS (
    SELECT meter, input_name, min(value) AS low, max(value) AS high
    FROM cells WHERE trains GROUP BY ALL
)
SELECT meter, input_name,
       count(value) FILTER (trains) AS training_values,
       count(value) FILTER (NOT trains) AS scoring_values,
       avg(value) FILTER (trains) AS training_mean, avg(value) FILTER (NOT trains) AS scoring_mean,
       min(low) AS training_min, max(high) AS training_max,
       count(*) FILTER (value < low OR value > high) AS outside_rows
FROM cells LEFT JOIN ranges USING (meter, input_name)
GROUP BY meter, input_name
