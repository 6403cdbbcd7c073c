-- The tally of each meter export.
SELECT file_name, count(line_no) FILTER (reason IS NULL) AS good_lines, count(reason) AS bad_lines,
       count(line_no) FILTER (reason IS NULL AND meter_reading IS NULL) AS null_readings,
       min(ts) FILTER (reason IS NULL) AS first_ts, max(ts) FILTER (reason IS NULL) AS last_ts
FROM (SELECT DISTINCT file_name FROM reading_lines)
LEFT JOIN {{judged_reading_lines}} USING (file_name)
GROUP BY file_name
