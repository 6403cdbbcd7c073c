-- The days on which a reporting building has weather hours without a reading.
SELECT building_id, ts::DATE AS reading_date, count(*) AS expected_hours,
       count(*) - count(reported) AS silent_hours,
       min(ts) FILTER (reported IS NULL) AS first_silent_ts
FROM buildings
JOIN (SELECT DISTINCT site_id, ts FROM weather) USING (site_id)
LEFT JOIN (SELECT DISTINCT building_id, ts, true AS reported FROM readings) USING (building_id, ts)
WHERE building_id IN (SELECT building_id FROM readings)
GROUP BY building_id, reading_date
HAVING silent_hours > 0
