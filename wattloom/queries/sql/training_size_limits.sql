-- The size limits over the training table.
WITH measured_rows AS {{repaired_rows}}
SELECT * FROM {{size_limits}}
