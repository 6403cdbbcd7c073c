-- Per meter and measure, how many rows took their weather from another time, and how far.
WITH cells AS (
    SELECT building_id, meter, epoch_us(ts) AS at_us,
           unnest(['air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
                   'sea_level_pressure', 'wind_direction', 'wind_speed']) AS measure,
           unnest([air_temperature, cloud_coverage, dew_temperature, precip_depth_1_hr,
                   sea_level_pressure, wind_direction, wind_speed]) IS NOT NULL AS own
    FROM {{expanded_rows}}
), traced AS (
    SELECT *,
           max(at_us) FILTER (own)
               OVER (PARTITION BY building_id, meter, measure ORDER BY at_us) AS before_us,
           min(at_us) FILTER (own)
               OVER (PARTITION BY building_id, meter, measure ORDER BY at_us DESC) AS after_us
    FROM cells
)
SELECT meter, measure, count(*) FILTER (own) AS own_rows,
       count(before_us) FILTER (NOT own) AS forward_rows,
       count(after_us) FILTER (before_us IS NULL) AS backward_rows,
       count(*) FILTER (before_us IS NULL AND after_us IS NULL) AS null_rows,
       avg(abs(at_us - coalesce(before_us, after_us))) FILTER (NOT own) / 3.6e9 AS mean_carry_hours,
       max(abs(at_us - coalesce(before_us, after_us))) FILTER (NOT own) / 3.6e9 AS max_carry_hours
FROM traced
GROUP BY meter, measure
