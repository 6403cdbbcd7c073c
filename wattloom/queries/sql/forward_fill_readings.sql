-- Distinct readings with the last known value carried into nulls.
SELECT building_id, meter, ts, meter_reading AS raw_reading,
       last_value(meter_reading IGNORE NULLS) OVER earlier AS meter_reading,
       last_value(CASE WHEN meter_reading IS NOT NULL THEN ts END IGNORE NULLS)
           OVER earlier AS source_ts
FROM (SELECT DISTINCT * FROM readings)
WINDOW earlier AS (PARTITION BY building_id, meter ORDER BY ts, meter_reading NULLS LAST
                   ROWS UNBOUNDED PRECEDING)
