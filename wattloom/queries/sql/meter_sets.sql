-- The meters of each building.
SELECT building_id, count(DISTINCT meter)::INT AS meter_count,
       list_sort(list(DISTINCT meter)) AS meters
FROM readings
GROUP BY building_id
