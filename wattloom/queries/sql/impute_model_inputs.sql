-- The nullable inputs with each null replaced by its meter's train mean.
WITH inputs AS {{model_inputs}},
means AS (
    SELECT meter, avg(COLUMNS(* EXCLUDE (building_id, meter, ts, dataset, indicators)))
    FROM inputs WHERE dataset = 'train' GROUP BY meter
)
SELECT building_id, meter, ts, dataset,
       coalesce(i.air_temperature, m.air_temperature, 0) AS air_temperature,
       coalesce(i.cloud_coverage, m.cloud_coverage, 0) AS cloud_coverage,
       coalesce(i.dew_temperature, m.dew_temperature, 0) AS dew_temperature,
       coalesce(i.precip_depth_1_hr, m.precip_depth_1_hr, 0) AS precip_depth_1_hr,
       coalesce(i.sea_level_pressure, m.sea_level_pressure, 0) AS sea_level_pressure,
       coalesce(i.wind_speed, m.wind_speed, 0) AS wind_speed,
       coalesce(i.age, m.age, 0) AS age,
       coalesce(i.wind_dir_sin, m.wind_dir_sin, 0) AS wind_dir_sin,
       coalesce(i.wind_dir_cos, m.wind_dir_cos, 0) AS wind_dir_cos,
       [(value IS NULL)::INT FOR value IN [
           i.air_temperature, i.cloud_coverage, i.dew_temperature, i.precip_depth_1_hr,
           i.sea_level_pressure, i.wind_speed, i.age, i.wind_dir_sin, i.wind_dir_cos]] AS missing
FROM inputs i LEFT JOIN means m USING (meter)
