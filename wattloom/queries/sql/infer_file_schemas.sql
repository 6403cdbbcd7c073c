-- The narrowest type of each column of each delivered file.
WITH lines AS (
    SELECT 'reading_lines' AS table_name, * FROM reading_lines
    UNION ALL SELECT 'weather_lines', * FROM weather_lines
    UNION ALL SELECT 'building_lines', * FROM building_lines
), split AS {{split_lines}},
cells AS (
    SELECT table_name, file_name, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS field,
           unnest(cells) AS cell
    FROM split
), counted AS (
    SELECT table_name, file_name, position, h.field AS column_name, count(r.cell) AS value_count,
           count(r.field) - count(r.cell) AS missing_count,
           bool_and(regexp_full_match(r.cell, '[+-]?[0-9]{1,18}')) AS all_whole,
           bool_and(regexp_full_match(r.cell,
               '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS all_decimal
    FROM (SELECT * FROM cells WHERE line_no = 1) h
    LEFT JOIN (SELECT * FROM cells WHERE line_no > 1) r
        USING (table_name, file_name, width, position)
    GROUP BY table_name, file_name, position, h.field
)
SELECT table_name, file_name, position, column_name,
       CASE WHEN all_whole AND missing_count = 0 THEN 'bigint'
            WHEN coalesce(all_decimal, true) THEN 'double' ELSE 'string' END AS inferred_type,
       value_count, missing_count
FROM counted
