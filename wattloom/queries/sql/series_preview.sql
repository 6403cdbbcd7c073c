-- The five earliest distinct readings of every series.
SELECT building_id, meter,
       (row_number() OVER (PARTITION BY building_id, meter
                           ORDER BY ts, meter_reading NULLS LAST))::INT AS position,
       ts, meter_reading
FROM (SELECT DISTINCT * FROM readings)
QUALIFY position <= 5
