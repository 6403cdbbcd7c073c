-- Every reading, numbered and flagged within its key.
WITH numbered AS (
    SELECT *, row_number() OVER by_value AS occurrence, rank() OVER by_value AS first_equal
    FROM readings
    WINDOW by_value AS (PARTITION BY building_id, meter, ts ORDER BY meter_reading NULLS LAST)
)
SELECT building_id, meter, ts, meter_reading, occurrence::INT AS occurrence,
       occurrence > 1 AS duplicated,
       occurrence > first_equal AS exact_copy,
       max(first_equal) OVER (PARTITION BY building_id, meter, ts) > 1 AS conflicting
FROM numbered
