-- Weather at every reading time, filled along the series.
WITH matched AS (
    SELECT *, list_count([air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
                          sea_level_pressure, wind_direction, wind_speed]) AS known
    FROM (SELECT DISTINCT building_id, meter, ts FROM readings)
    LEFT JOIN buildings USING (building_id)
    LEFT JOIN (SELECT DISTINCT * FROM weather) USING (site_id, ts)
), filled AS (
    SELECT building_id, meter, ts, known,
           coalesce(last_value(air_temperature IGNORE NULLS) OVER earlier,
                    first_value(air_temperature IGNORE NULLS) OVER later) AS air_temperature,
           coalesce(last_value(cloud_coverage IGNORE NULLS) OVER earlier,
                    first_value(cloud_coverage IGNORE NULLS) OVER later) AS cloud_coverage,
           coalesce(last_value(dew_temperature IGNORE NULLS) OVER earlier,
                    first_value(dew_temperature IGNORE NULLS) OVER later) AS dew_temperature,
           coalesce(last_value(precip_depth_1_hr IGNORE NULLS) OVER earlier,
                    first_value(precip_depth_1_hr IGNORE NULLS) OVER later) AS precip_depth_1_hr,
           coalesce(last_value(sea_level_pressure IGNORE NULLS) OVER earlier,
                    first_value(sea_level_pressure IGNORE NULLS) OVER later) AS sea_level_pressure,
           coalesce(last_value(wind_direction IGNORE NULLS) OVER earlier,
                    first_value(wind_direction IGNORE NULLS) OVER later) AS wind_direction,
           coalesce(last_value(wind_speed IGNORE NULLS) OVER earlier,
                    first_value(wind_speed IGNORE NULLS) OVER later) AS wind_speed
    FROM matched
    WINDOW series AS (PARTITION BY building_id, meter ORDER BY ts),
           earlier AS (series ROWS UNBOUNDED PRECEDING),
           later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (known),
       (list_count([air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
                    sea_level_pressure, wind_direction, wind_speed]) - known)::INT AS filled_count
FROM filled
