-- Calendar and cyclical features of every request, without repair.
SELECT row_id,
       year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
       (year(ts) - year_built)::INT AS age,
       round(sin(2 * pi() * month(ts) / 12), 6) + 0.0 AS month_sin,
       round(cos(2 * pi() * month(ts) / 12), 6) + 0.0 AS month_cos,
       round(sin(2 * pi() * day(ts) / 31), 6) + 0.0 AS day_sin,
       round(cos(2 * pi() * day(ts) / 31), 6) + 0.0 AS day_cos,
       round(sin(2 * pi() * hour(ts) / 23), 6) + 0.0 AS hour_sin,
       round(cos(2 * pi() * hour(ts) / 23), 6) + 0.0 AS hour_cos,
       round(sin(2 * pi() * wind_direction / 360), 6) + 0.0 AS wind_dir_sin,
       round(cos(2 * pi() * wind_direction / 360), 6) + 0.0 AS wind_dir_cos
FROM requests
LEFT JOIN buildings USING (building_id)
LEFT JOIN (SELECT DISTINCT * FROM weather_scoring) USING (site_id, ts)
