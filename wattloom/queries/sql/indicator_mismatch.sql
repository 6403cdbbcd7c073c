-- On which sides each of a meter's indicators occurs.
WITH cells AS (
    SELECT meter,
           unnest(['site_id', 'primary_use', 'square_feet_profile']) AS source_column,
           coalesce(unnest([site_id::VARCHAR, primary_use, square_feet_profile]), 'nan') AS level
    FROM {{scoring_features_as_trained}}
), scoring AS (
    SELECT meter, source_column || '_' || level AS indicator, count(*) AS row_count
    FROM cells GROUP BY ALL
)
SELECT meter, indicator, coalesce(t.row_count, 0) AS training_rows,
       coalesce(s.row_count, 0) AS scoring_rows,
       CASE WHEN s.row_count IS NULL THEN 'training_only'
            WHEN t.row_count IS NULL THEN 'scoring_only' ELSE 'both' END AS status
FROM {{category_levels}} t FULL JOIN scoring s USING (meter, indicator)
