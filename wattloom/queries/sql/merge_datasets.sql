-- Readings full-joined with the weather of every building.
SELECT DISTINCT building_id, meter, ts, meter_reading,
       site_id, primary_use, square_feet, year_built, floor_count,
       air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
       sea_level_pressure, wind_direction, wind_speed
FROM (SELECT * FROM weather LEFT JOIN buildings USING (site_id))
FULL JOIN readings USING (building_id, ts)
