-- The label and the encoded inputs of every usable training row.
WITH usable AS (
    SELECT *, ['site_id_' || coalesce(site_id::VARCHAR, 'nan'),
               'primary_use_' || coalesce(primary_use, 'nan'),
               'square_feet_profile_' || coalesce(square_feet_profile, 'nan')] AS own
    FROM {{training_features}}
    WHERE meter_reading >= 0
), trained AS (
    SELECT meter, list(indicator ORDER BY position) AS names FROM {{category_levels}} GROUP BY meter
)
SELECT building_id, meter, ts, meter_reading,
       CASE WHEN ts <= TIMESTAMP '2016-10-31 00:00:00' THEN 'train' ELSE 'test' END AS dataset,
       air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr, sea_level_pressure,
       wind_speed, age,
       month_sin, month_cos, day_sin, day_cos, hour_sin, hour_cos, wind_dir_sin, wind_dir_cos,
       [list_contains(own, name)::INT FOR name IN names] AS indicators
FROM usable JOIN trained USING (meter)
