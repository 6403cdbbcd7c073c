-- Outages of over an hour, and how many of their full hours the repair restores.
WITH gaps AS (
    SELECT building_id, meter, ts AS gap_end,
           lag(ts) OVER (PARTITION BY building_id, meter ORDER BY ts) AS gap_start
    FROM (SELECT DISTINCT building_id, meter, ts FROM readings WHERE meter_reading IS NOT NULL)
    QUALIFY gap_end > gap_start + INTERVAL 1 HOUR
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', gap_start) + INTERVAL 1 HOUR, gap_end,
               INTERVAL 1 HOUR)) AS ts
    FROM gaps
), present AS (
    SELECT DISTINCT building_id, meter, ts, true AS repaired FROM {{expanded_rows}}
)
SELECT building_id, meter, gap_start, gap_end,
       count(*) AS missing_hours, count(repaired) AS repaired_hours
FROM hours LEFT JOIN present USING (building_id, meter, ts)
GROUP BY building_id, meter, gap_start, gap_end
