-- The good lines of the meter exports.
SELECT file_name, line_no, building_id, meter, ts, meter_reading
FROM {{judged_reading_lines}}
WHERE reason IS NULL
