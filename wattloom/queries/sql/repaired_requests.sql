-- The requests after all fills.
SELECT row_id, building_id, meter, ts,
       max(site_id) OVER (PARTITION BY building_id, meter) AS site_id,
       max(primary_use) OVER (PARTITION BY building_id, meter) AS primary_use,
       max(square_feet) OVER (PARTITION BY building_id, meter) AS square_feet,
       max(year_built) OVER (PARTITION BY building_id, meter) AS year_built,
       floor_count,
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
FROM {{merged_requests}}
WHERE row_id IS NOT NULL
WINDOW series AS (PARTITION BY building_id, meter ORDER BY ts),
       earlier AS (series ROWS UNBOUNDED PRECEDING),
       later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
