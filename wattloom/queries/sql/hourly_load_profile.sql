-- The mean daily cycle per use and meter.
WITH averages AS (
    SELECT building_id, meter, hour(ts)::INT AS hour, avg(meter_reading) AS average
    FROM (SELECT DISTINCT * FROM readings) WHERE meter_reading >= 0 GROUP BY ALL
)
SELECT coalesce(primary_use, 'nan') AS primary_use, meter, hour, count(*) AS building_count,
       avg(average) AS mean_reading,
       avg(CASE WHEN square_feet > 0 THEN average / square_feet END) AS mean_per_square_foot
FROM averages JOIN buildings USING (building_id)
GROUP BY 1, meter, hour
