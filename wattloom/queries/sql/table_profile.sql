-- Shape, types, nulls and distinct values of the five inputs.
WITH counts AS (
    SELECT 'readings' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM readings) ON COLUMNS(*))
    UNION ALL
    SELECT 'weather' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM weather) ON COLUMNS(*))
    UNION ALL
    SELECT 'buildings' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM buildings) ON COLUMNS(*))
    UNION ALL
    SELECT 'requests' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM requests) ON COLUMNS(*))
    UNION ALL
    SELECT 'weather_scoring' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
        FROM weather_scoring) ON COLUMNS(*))
)
SELECT table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
       value[1] AS row_count, value[1] - value[2] AS null_count, value[3] AS distinct_count
FROM (SELECT table_name, name AS column_name, value FROM counts)
JOIN information_schema.columns USING (table_name, column_name)
