-- The good lines of the station exports, with columns matched by name.
WITH lines AS (
    SELECT * FROM weather_lines
), split AS {{split_lines}},
named AS (
    SELECT r.file_name, r.line_no,
           r.cells[list_position(h.fields, 'site_id')] AS site,
           r.cells[list_position(h.fields, 'timestamp')] AS stamp,
           [r.cells[list_position(h.fields, name)] FOR name IN [
               'air_temperature', 'cloud_coverage', 'dew_temperature', 'precip_depth_1_hr',
               'sea_level_pressure', 'wind_direction', 'wind_speed']] AS texts
    FROM split r JOIN split h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE r.line_no > 1 AND len(r.fields) = len(h.fields)
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(site, '[0-9]+(\.0)?')
                THEN try_cast(split_part(site, '.', 1) AS BIGINT) END AS site_id,
           CASE WHEN regexp_full_match(stamp,
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND stamp NOT LIKE '0000%' THEN try_cast(stamp AS TIMESTAMP) END AS ts,
           [CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
                      FOR t IN texts] AS numbers
    FROM named
)
SELECT file_name, line_no, site_id, ts,
       numbers[1] AS air_temperature,
       numbers[2] AS cloud_coverage,
       numbers[3] AS dew_temperature,
       numbers[4] AS precip_depth_1_hr,
       numbers[5] AS sea_level_pressure,
       numbers[6] AS wind_direction,
       numbers[7] AS wind_speed
FROM parsed
WHERE site_id IS NOT NULL AND ts IS NOT NULL AND list_count(numbers) = list_count(texts)
