-- Each meter's ordered indicators.
WITH cells AS (
    SELECT meter, unnest([1, 2, 3]) AS column_order,
           unnest(['site_id', 'primary_use', 'square_feet_profile']) AS source_column,
           coalesce(unnest([site_id::VARCHAR, primary_use, square_feet_profile]), 'nan') AS level
    FROM {{training_features}}
    WHERE meter_reading >= 0
)
SELECT meter, source_column, level, source_column || '_' || level AS indicator,
       (row_number() OVER (PARTITION BY meter ORDER BY column_order, level))::INT AS position,
       count(*) AS row_count
FROM cells
GROUP BY meter, column_order, source_column, level
