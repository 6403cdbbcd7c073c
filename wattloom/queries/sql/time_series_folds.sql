-- Each meter's train rows in time order, with the fold that validates on each.
WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY meter) AS n,
           row_number() OVER (PARTITION BY meter ORDER BY ts, building_id,
               meter_reading) - 1 AS position
    FROM {{repaired_rows}}
    WHERE meter_reading >= 0 AND ts <= TIMESTAMP '2016-10-31 00:00:00'
)
SELECT meter, position, building_id, ts, meter_reading,
       CASE WHEN position >= n - 5 * (n // 6)
            THEN (position - (n - 5 * (n // 6))) // (n // 6) END::INT AS valid_fold
FROM numbered
