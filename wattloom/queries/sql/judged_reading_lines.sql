-- Every line of the meter exports after a header, with its values and what is wrong with it.
WITH lines AS (
    SELECT * FROM reading_lines WHERE line_no > 1
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cells[1], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[1], '.', 1) AS BIGINT) END AS building_id,
           CASE WHEN regexp_full_match(cells[2], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[2], '.', 1) AS INT) END AS meter,
           CASE WHEN regexp_full_match(cells[3],
               '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND cells[3] NOT LIKE '0000%' THEN try_cast(cells[3] AS TIMESTAMP) END AS ts,
           CASE WHEN regexp_full_match(cells[4],
               '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(cells[4] AS DOUBLE))
                     THEN try_cast(cells[4] AS DOUBLE) END AS meter_reading
    FROM {{split_lines}}
)
SELECT *,
       CASE WHEN line = '' THEN 'empty'
            WHEN line = 'building_id,meter,timestamp,meter_reading' THEN 'header'
            WHEN len(fields) IS DISTINCT FROM 4 THEN 'malformed'
            WHEN building_id IS NULL THEN 'building_id'
            WHEN meter IS NULL THEN 'meter'
            WHEN ts IS NULL THEN 'timestamp'
            WHEN meter_reading IS NULL AND cells[4] IS NOT NULL THEN 'meter_reading' END AS reason
FROM parsed
