-- Nulls per column before and after each repair.
WITH expanded AS (
    SELECT * EXCLUDE (is_placeholder) FROM {{expanded_rows}}
), reading_filled AS (
    SELECT * REPLACE (last_value(meter_reading IGNORE NULLS) OVER (
               PARTITION BY building_id, meter ORDER BY ts, meter_reading NULLS LAST
               ROWS UNBOUNDED PRECEDING) AS meter_reading)
    FROM expanded
), attributes_filled AS (
    SELECT * REPLACE (
           max(site_id) OVER (PARTITION BY building_id) AS site_id,
           max(primary_use) OVER (PARTITION BY building_id) AS primary_use,
           max(square_feet) OVER (PARTITION BY building_id) AS square_feet,
           max(year_built) OVER (PARTITION BY building_id) AS year_built)
    FROM reading_filled
), staged AS (
    SELECT 'merged' AS stage, 1 AS present, * FROM {{merge_datasets}}
    UNION ALL SELECT 'expanded', 1, * FROM expanded
    UNION ALL SELECT 'reading_filled', 1, * FROM reading_filled
    UNION ALL SELECT 'attributes_filled', 1, * FROM attributes_filled
    UNION ALL SELECT 'weather_filled', 1, * FROM {{repaired_rows}}
), stages AS (
    SELECT unnest(['merged', 'expanded', 'reading_filled', 'attributes_filled',
               'weather_filled']) AS stage
), counts AS (
    SELECT stage, count(present) AS row_count, count(COLUMNS(* EXCLUDE (stage, present)))
    FROM stages LEFT JOIN staged USING (stage)
    GROUP BY stage
)
SELECT stage, name AS column_name, row_count, row_count - value AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (stage, row_count)))
