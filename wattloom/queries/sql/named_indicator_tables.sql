-- How often each indicator is set among its meter's training rows and requests.
WITH sides AS (
    SELECT meter, site_id, primary_use, square_feet_profile, meter_reading
    FROM {{training_features}} WHERE meter_reading >= 0
    UNION ALL
    SELECT meter, site_id, primary_use, square_feet_profile, NULL
    FROM {{scoring_features_as_trained}}
), cells AS (
    SELECT meter, meter_reading,
           unnest(['site_id', 'primary_use', 'square_feet_profile']) AS source_column,
           coalesce(unnest([site_id::VARCHAR, primary_use, square_feet_profile]), 'nan') AS level
    FROM sides
), named AS (
    SELECT *, row_number() OVER (PARTITION BY meter, lower(indicator) ORDER BY position) AS namesake
    FROM {{category_levels}}
)
SELECT meter, indicator, indicator || if(namesake = 1, '', '_' || namesake) AS column_name,
       position, count(meter_reading) AS training_ones,
       count(*) - count(meter_reading) AS scoring_ones, avg(meter_reading) AS mean_reading
FROM named JOIN cells USING (meter, source_column, level)
GROUP BY ALL
