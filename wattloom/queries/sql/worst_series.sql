-- The 20 series per meter whose holdout departs most from their history.
WITH usable AS (
    SELECT *, ln(1 + meter_reading) AS y
    FROM (SELECT DISTINCT * FROM readings) WHERE meter_reading >= 0
), history AS (
    SELECT * FROM usable WHERE ts <= TIMESTAMP '2016-10-31 00:00:00'
), errors AS (
    SELECT meter, building_id, count(*) AS holdout_rows,
           sum(pow(y - coalesce(own_mean, meter_mean), 2)) AS squared_error
    FROM usable
    JOIN (SELECT meter, avg(y) AS meter_mean FROM history GROUP BY ALL) USING (meter)
    LEFT JOIN (SELECT building_id, meter, avg(y) AS own_mean FROM history GROUP BY ALL)
        USING (building_id, meter)
    WHERE ts > TIMESTAMP '2016-10-31 00:00:00'
    GROUP BY meter, building_id
)
SELECT meter,
       (row_number() OVER (PARTITION BY meter
                           ORDER BY round(squared_error, 6) DESC, building_id))::INT AS error_rank,
       building_id, holdout_rows, squared_error, sqrt(squared_error / holdout_rows) AS rmsle,
       squared_error / nullif(sum(squared_error) OVER (PARTITION BY meter), 0) AS error_share
FROM errors
QUALIFY error_rank <= 20
