-- The rows of the training table before any fill.
SELECT *, false AS is_placeholder FROM {{merge_datasets}} WHERE meter IS NOT NULL
UNION ALL
SELECT *, true FROM {{expand_missing_meters}}
