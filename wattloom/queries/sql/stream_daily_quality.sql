-- Volume, nulls, zeros and negatives per site, meter and day.
SELECT site_id, meter, ts::DATE AS reading_date, count(*) AS row_count,
       count(*) FILTER (meter_reading IS NULL) AS null_readings,
       count(*) FILTER (meter_reading = 0) AS zero_readings,
       count(*) FILTER (meter_reading < 0) AS negative_readings,
       avg(meter_reading) AS mean_reading, max(meter_reading) AS max_reading
FROM readings LEFT JOIN buildings USING (building_id)
GROUP BY site_id, meter, reading_date
