-- The extent of each meter's distinct readings.
SELECT meter, count(*) AS row_count, count(DISTINCT building_id) AS building_count,
       count(*) - count(meter_reading) AS null_readings, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(meter_reading) AS reading_sum
FROM (SELECT DISTINCT * FROM readings)
GROUP BY meter
