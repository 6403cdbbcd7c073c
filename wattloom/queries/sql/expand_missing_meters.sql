-- Each merged row without a meter, once for every meter of its building.
SELECT m.* REPLACE (s.meter AS meter)
FROM {{merge_datasets}} m
JOIN (SELECT DISTINCT building_id, meter FROM readings) s ON s.building_id = m.building_id
WHERE m.meter IS NULL
