-- The distinct readings that have weather.
SELECT * FROM {{merge_datasets}} WHERE meter IS NOT NULL AND site_id IS NOT NULL
