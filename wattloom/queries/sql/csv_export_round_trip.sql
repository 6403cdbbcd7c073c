-- Readings with their attributes; only text that spells a missing value does not survive CSV.
SELECT building_id, meter, ts, meter_reading, site_id,
       CASE WHEN primary_use NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
            THEN primary_use END AS primary_use,
       square_feet, year_built, floor_count
FROM readings LEFT JOIN buildings USING (building_id)
