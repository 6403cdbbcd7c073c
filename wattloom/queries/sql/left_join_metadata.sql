-- Every distinct station report with each building of its site.
SELECT DISTINCT building_id, ts, site_id, primary_use, square_feet, year_built, floor_count,
       weather.* EXCLUDE (site_id, ts)
FROM weather LEFT JOIN buildings USING (site_id)
