-- Per requested series, whether it has a register entry, weather and a history.
WITH requested AS (
    SELECT building_id, meter, count(*) AS request_count,
           bool_or(site_id IS NOT NULL) AS registered,
           count(has_weather) AS requests_with_weather
    FROM requests
    LEFT JOIN buildings USING (building_id)
    LEFT JOIN (SELECT DISTINCT site_id, ts, true AS has_weather FROM weather_scoring)
        USING (site_id, ts)
    GROUP BY building_id, meter
), history AS (
    SELECT building_id, meter, count(DISTINCT ts) AS times, max(ts) AS last_history_ts
    FROM readings WHERE meter_reading >= 0 GROUP BY ALL
)
SELECT requested.*, coalesce(times, 0) AS history_times, last_history_ts
FROM requested LEFT JOIN history USING (building_id, meter)
