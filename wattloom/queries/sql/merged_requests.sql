-- Requests full-joined with the weather of every building.
SELECT *
FROM (SELECT DISTINCT * FROM weather_scoring LEFT JOIN buildings USING (site_id))
FULL JOIN requests USING (building_id, ts)
