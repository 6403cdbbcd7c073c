-- Station reports with the next known value carried back into nulls.
SELECT site_id, ts,
       first_value(air_temperature IGNORE NULLS) OVER later AS air_temperature,
       first_value(cloud_coverage IGNORE NULLS) OVER later AS cloud_coverage,
       first_value(dew_temperature IGNORE NULLS) OVER later AS dew_temperature,
       first_value(precip_depth_1_hr IGNORE NULLS) OVER later AS precip_depth_1_hr,
       first_value(sea_level_pressure IGNORE NULLS) OVER later AS sea_level_pressure,
       first_value(wind_direction IGNORE NULLS) OVER later AS wind_direction,
       first_value(wind_speed IGNORE NULLS) OVER later AS wind_speed
FROM (SELECT DISTINCT * FROM weather)
WINDOW later AS (PARTITION BY site_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
