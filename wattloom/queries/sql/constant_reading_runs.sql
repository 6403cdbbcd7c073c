-- Stretches of a day or more in which a meter reported one value.
WITH kept AS (
    SELECT building_id, meter, ts, max(meter_reading) AS meter_reading
    FROM readings WHERE meter_reading IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY building_id, meter ORDER BY ts)
              - row_number()
                  OVER (PARTITION BY building_id, meter, meter_reading ORDER BY ts) AS island
    FROM kept
)
SELECT building_id, meter, min(ts) AS run_start, max(ts) AS run_end, meter_reading,
       count(*) AS reading_count
FROM islands
GROUP BY building_id, meter, meter_reading, island
HAVING max(ts) >= min(ts) + INTERVAL 24 HOUR
