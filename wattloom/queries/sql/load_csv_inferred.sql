-- The type and content of each input column when it is judged by its text alone.
WITH texts AS (
    SELECT 'readings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM readings)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather', * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'buildings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM buildings)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'requests', * FROM (SELECT COLUMNS(*)::VARCHAR FROM requests)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'weather_scoring', * FROM (SELECT COLUMNS(*)::VARCHAR FROM weather_scoring)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT table_name, column_name, true AS is_cell,
           if(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, text) AS text
    FROM texts
)
SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE WHEN column_name = 'ts' THEN 'timestamp_ntz'
            WHEN bool_and(coalesce(regexp_full_match(text, '[+-]?\d{1,18}'), false)) THEN 'bigint'
            WHEN count(text) = count(try_cast(text AS DOUBLE)) THEN 'double'
            ELSE 'string' END AS data_type,
       count(text) AS value_count, count(is_cell) - count(text) AS missing_count,
       if(data_type = 'string', NULL, min(try_cast(text AS DOUBLE))) AS min_number,
       if(data_type = 'string', NULL, max(try_cast(text AS DOUBLE))) AS max_number,
       if(data_type = 'string', NULL, avg(try_cast(text AS DOUBLE))) AS mean_number,
       min(try_cast(text AS TIMESTAMP)) FILTER (column_name = 'ts') AS first_ts,
       max(try_cast(text AS TIMESTAMP)) FILTER (column_name = 'ts') AS last_ts,
       if(data_type = 'string', sum(length(text))::BIGINT, NULL) AS text_length
FROM (SELECT table_name, column_name, ordinal_position FROM information_schema.columns)
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('readings', 'weather', 'buildings', 'requests', 'weather_scoring')
GROUP BY table_name, column_name, ordinal_position
