-- The features of every request, classed by the training size limits.
WITH filled_rows AS {{repaired_requests}},
limits AS {{training_size_limits}}
SELECT * FROM {{derived_features}}
