-- Each series' extent and last known value.
SELECT building_id, meter, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
       max(ts) FILTER (meter_reading IS NOT NULL) AS known_ts,
       last(meter_reading ORDER BY ts, meter_reading)
           FILTER (meter_reading IS NOT NULL) AS known_reading
FROM readings
GROUP BY building_id, meter
