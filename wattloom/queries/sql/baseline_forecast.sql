-- Every request forecast from the most specific historical average.
WITH history AS (
    SELECT *, ln(1 + meter_reading) AS y
    FROM (SELECT DISTINCT * FROM readings) WHERE meter_reading >= 0
)
SELECT row_id, exp(coalesce(by_hour, by_series, by_meter)) - 1 AS meter_reading,
       CASE WHEN by_hour IS NOT NULL THEN 'series_hour' WHEN by_series IS NOT NULL THEN 'series'
            WHEN by_meter IS NOT NULL THEN 'meter' ELSE 'none' END AS basis
FROM (SELECT *, hour(ts) AS hour FROM requests)
LEFT JOIN (SELECT building_id, meter, hour(ts) AS hour, avg(y) AS by_hour FROM history GROUP BY ALL)
    USING (building_id, meter, hour)
LEFT JOIN (SELECT building_id, meter, avg(y) AS by_series FROM history GROUP BY ALL)
    USING (building_id, meter)
LEFT JOIN (SELECT meter, avg(y) AS by_meter FROM history GROUP BY ALL) USING (meter)
