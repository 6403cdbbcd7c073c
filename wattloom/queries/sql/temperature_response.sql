-- Per series, the least-squares line of ln(1 + reading) on air temperature.
WITH pairs AS (
    SELECT building_id, meter, air_temperature AS x, ln(1 + meter_reading) AS y
    FROM (SELECT DISTINCT * FROM readings WHERE meter_reading >= 0)
    JOIN buildings USING (building_id)
    JOIN (SELECT DISTINCT * FROM weather) USING (site_id, ts)
    WHERE air_temperature IS NOT NULL
), fits AS (
    SELECT building_id, meter, count(*) AS pair_count, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept, corr(y, x) AS correlation,
           count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS defined
    FROM pairs GROUP BY building_id, meter
)
SELECT building_id, meter, pair_count, CASE WHEN defined THEN slope END AS slope,
       CASE WHEN defined THEN intercept END AS intercept,
       CASE WHEN defined THEN correlation END AS correlation
FROM fits
