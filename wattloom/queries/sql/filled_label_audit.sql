-- Per series, how many labels were measured and how many were carried forward.
WITH traced AS (
    SELECT *, max(CASE WHEN meter_reading IS NOT NULL THEN ts END)
                  OVER (PARTITION BY building_id, meter ORDER BY ts) AS source_ts
    FROM {{expanded_rows}}
), judged AS (
    SELECT *, meter_reading IS NULL AND source_ts IS NOT NULL AS filled FROM traced
)
SELECT building_id, meter, count(*) AS row_count, count(meter_reading) AS observed_rows,
       count(*) FILTER (filled AND NOT is_placeholder) AS filled_null_rows,
       count(*) FILTER (filled AND is_placeholder) AS filled_gap_rows,
       count(*) FILTER (source_ts IS NULL) AS unfilled_rows,
       max(epoch_us(ts) - epoch_us(source_ts)) FILTER (filled) / 3.6e9 AS longest_carry_hours
FROM judged
GROUP BY building_id, meter
