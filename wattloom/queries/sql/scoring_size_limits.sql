-- The size limits that scoring computes for itself.
WITH measured_rows AS {{merged_requests}}
SELECT * FROM {{size_limits}}
