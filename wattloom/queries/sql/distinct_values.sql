-- The values of the merged table's category columns.
WITH cells AS (
    SELECT building_id,
           unnest(['meter', 'site_id', 'primary_use', 'year_built', 'floor_count']) AS column_name,
           unnest([meter::VARCHAR, site_id::VARCHAR, primary_use::VARCHAR, year_built::VARCHAR,
                   floor_count::VARCHAR]) AS value
    FROM {{merge_datasets}}
)
SELECT column_name, value, count(*) AS row_count, count(DISTINCT building_id) AS building_count
FROM cells
GROUP BY column_name, value
