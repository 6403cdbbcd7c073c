-- Per meter, what a Poisson model must reproduce, and the holdout deviance that it has to beat.
WITH labels AS (
    SELECT meter, dataset, meter_reading AS y,
           nullif(avg(meter_reading) FILTER (dataset = 'train') OVER (PARTITION BY meter), 0) AS p
    FROM {{model_inputs}}
)
SELECT meter, count(*) AS row_count, avg(y) AS mean_reading,
       avg(2 * (y * ln(if(y > 0, y, 1) / p) - y + p)) FILTER (dataset = 'test') AS constant_deviance
FROM labels
GROUP BY meter
