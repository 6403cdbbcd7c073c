-- The number of rows after each step of the merge.
WITH paired AS (
    SELECT *, true AS has_weather FROM weather LEFT JOIN buildings USING (site_id)
), paired_distinct AS (
    SELECT DISTINCT * FROM paired
), joined AS (
    SELECT * FROM paired_distinct FULL JOIN readings USING (building_id, ts)
), merged AS (
    SELECT DISTINCT * FROM joined
)
SELECT 'paired' AS step, count(*) AS row_count FROM paired
UNION ALL SELECT 'paired_distinct', count(*) FROM paired_distinct
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'merged', count(*) FROM merged
UNION ALL SELECT 'matched', count(*) FROM merged WHERE has_weather AND meter IS NOT NULL
UNION ALL SELECT 'weather_only', count(*) FROM merged WHERE meter IS NULL
UNION ALL SELECT 'reading_only', count(*) FROM merged WHERE has_weather IS NULL
