-- For every time with a null reading, the series' latest known value up to it.
SELECT n.building_id, n.meter, n.ts, k.largest AS filled_reading, k.ts AS source_ts
FROM (SELECT DISTINCT building_id, meter, ts FROM readings WHERE meter_reading IS NULL) n
ASOF LEFT JOIN (SELECT building_id, meter, ts, max(meter_reading) AS largest
                FROM readings WHERE meter_reading IS NOT NULL GROUP BY ALL) k
    ON n.building_id = k.building_id AND n.meter = k.meter AND n.ts >= k.ts
