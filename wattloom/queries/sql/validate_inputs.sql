-- The violations of every check of the five inputs.
SELECT 'readings' AS table_name, 'repeated_row' AS check_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS violations,
       count(*) AS table_rows FROM readings
UNION ALL
SELECT 'weather', 'repeated_row',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather)),
       count(*) FROM weather
UNION ALL
SELECT 'weather_scoring', 'repeated_row',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weather_scoring)),
       count(*) FROM weather_scoring
UNION ALL
SELECT 'readings', 'unknown_building',
       count(*) FILTER (building_id NOT IN (SELECT building_id FROM buildings)),
       count(*) FROM readings
UNION ALL
SELECT 'requests', 'unknown_building',
       count(*) FILTER (building_id NOT IN (SELECT building_id FROM buildings)),
       count(*) FROM requests
UNION ALL
SELECT 'weather', 'unknown_site',
       count(*) FILTER (site_id NOT IN (SELECT site_id FROM buildings)),
       count(*) FROM weather
UNION ALL
SELECT 'weather_scoring', 'unknown_site',
       count(*) FILTER (site_id NOT IN (SELECT site_id FROM buildings)),
       count(*) FROM weather_scoring
UNION ALL
SELECT 'readings', 'conflicting_key',
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM readings)
                              GROUP BY building_id, meter, ts HAVING count(*) > 1)),
       count(*) FROM readings
UNION ALL
SELECT 'readings', 'null_reading',
       count(*) FILTER (meter_reading IS NULL),
       count(*) FROM readings
UNION ALL
SELECT 'readings', 'negative_reading',
       count(*) FILTER (meter_reading < 0),
       count(*) FROM readings
UNION ALL
SELECT 'requests', 'repeated_key',
       count(*) - count(DISTINCT (building_id, meter, ts)),
       count(*) FROM requests
UNION ALL
SELECT 'requests', 'unknown_meter',
       count(*) FILTER (meter NOT IN (SELECT meter FROM readings)),
       count(*) FROM requests
UNION ALL
SELECT 'buildings', 'no_readings',
       count(*) FILTER (building_id NOT IN (SELECT building_id FROM readings)),
       count(*) FROM buildings
UNION ALL
SELECT 'buildings', 'no_weather',
       count(*) FILTER (site_id NOT IN (SELECT site_id FROM weather)),
       count(*) FROM buildings
UNION ALL
SELECT 'buildings', 'no_scoring_weather',
       count(*) FILTER (site_id NOT IN (SELECT site_id FROM weather_scoring)),
       count(*) FROM buildings
