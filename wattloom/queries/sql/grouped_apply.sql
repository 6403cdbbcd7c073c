-- Each series' day with up to three nulls in a row filled, and the other nulls dropped.
SELECT * FROM (
    SELECT site_id, building_id, meter, ts,
           last_value(meter_reading IGNORE NULLS) OVER (
               PARTITION BY building_id, meter, ts::DATE ORDER BY ts, meter_reading NULLS LAST
               ROWS 3 PRECEDING) AS meter_reading,
           meter_reading IS NULL AS filled
    FROM (SELECT DISTINCT * FROM readings) JOIN buildings USING (building_id)
)
WHERE meter_reading IS NOT NULL
