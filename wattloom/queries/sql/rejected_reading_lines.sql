-- The bad lines of the meter exports.
SELECT file_name, line_no, line, reason,
       avg((reason IS NOT NULL)::INT) OVER (PARTITION BY file_name) AS file_bad_share
FROM {{judged_reading_lines}}
QUALIFY reason IS NOT NULL
