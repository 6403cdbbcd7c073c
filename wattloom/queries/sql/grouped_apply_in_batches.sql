-- Each series' month with up to three nulls in a row filled, and the other nulls dropped.
SELECT * FROM (
    SELECT building_id, meter, ts,
           last_value(meter_reading IGNORE NULLS) OVER (
               PARTITION BY building_id, meter, billing_month ORDER BY ts, meter_reading NULLS LAST
               ROWS 3 PRECEDING) AS meter_reading,
           billing_month,
           meter_reading IS NULL AS filled
    FROM (SELECT DISTINCT *, date_trunc('month', ts)::DATE AS billing_month FROM readings)
)
WHERE meter_reading IS NOT NULL
