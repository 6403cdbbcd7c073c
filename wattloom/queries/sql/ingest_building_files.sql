-- The good lines of the register exports.
WITH lines AS (
    SELECT * FROM building_lines WHERE line_no > 1
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cells[1], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[1], '.', 1) AS BIGINT) END AS site_id,
           CASE WHEN regexp_full_match(cells[2], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[2], '.', 1) AS BIGINT) END AS building_id,
           cells[3] AS primary_use,
           CASE WHEN regexp_full_match(cells[4], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[4], '.', 1) AS BIGINT) END AS square_feet,
           CASE WHEN regexp_full_match(cells[5], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[5], '.', 1) AS INT) END AS year_built,
           CASE WHEN regexp_full_match(cells[6], '[0-9]+(\.0)?')
                THEN try_cast(split_part(cells[6], '.', 1) AS INT) END AS floor_count
    FROM {{split_lines}}
    WHERE len(fields) = 6
)
SELECT file_name, line_no, building_id, site_id, primary_use, square_feet, year_built, floor_count
FROM parsed
WHERE building_id IS NOT NULL
  AND list_count([site_id, building_id, square_feet, year_built, floor_count])
      = list_count(cells[:2] || cells[4:])
