-- Each numeric input's correlation with ln(1 + reading) over the train rows.
WITH cells AS (
    SELECT meter, ln(1 + meter_reading) AS y,
           unnest(['air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
                   'sea_level_pressure', 'wind_speed', 'age', 'month_sin', 'month_cos',
                   'day_sin', 'day_cos', 'hour_sin', 'hour_cos', 'wind_dir_sin',
                   'wind_dir_cos']) AS input_name,
           unnest([air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
                   sea_level_pressure, wind_speed, age, month_sin, month_cos, day_sin, day_cos,
                   hour_sin, hour_cos, wind_dir_sin, wind_dir_cos])::DOUBLE AS x
    FROM {{training_features}}
    WHERE meter_reading >= 0 AND ts <= TIMESTAMP '2016-10-31 00:00:00'
)
SELECT meter, input_name, count(x) AS pair_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(x, y) END AS correlation
FROM cells
GROUP BY meter, input_name
