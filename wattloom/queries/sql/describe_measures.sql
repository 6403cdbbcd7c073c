-- Exact summary statistics per meter and measure.
WITH cells AS (
    SELECT meter,
           unnest(['meter_reading', 'square_feet', 'air_temperature', 'cloud_coverage',
                   'dew_temperature', 'precip_depth_1_hr', 'sea_level_pressure',
                   'wind_direction', 'wind_speed']) AS column_name,
           unnest([meter_reading, square_feet, air_temperature, cloud_coverage, dew_temperature,
                   precip_depth_1_hr, sea_level_pressure, wind_direction,
                   wind_speed])::DOUBLE AS value
    FROM {{merge_datasets}}
    WHERE meter IS NOT NULL
)
SELECT meter, column_name, count(value) AS value_count, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM cells
GROUP BY meter, column_name
