-- Per meter, the rows on each side of the cutoff, and the holdout errors of the best constants.
WITH labels AS (
    SELECT meter, dataset = 'test' AS held_out, meter_reading AS y,
           avg(ln(1 + meter_reading)) FILTER (dataset = 'train') OVER own AS level,
           nullif(avg(meter_reading) FILTER (dataset = 'train') OVER own, 0) AS p
    FROM {{model_inputs}}
    WINDOW own AS (PARTITION BY meter)
)
SELECT meter, count(*) FILTER (NOT held_out) AS train_rows,
       count(*) FILTER (held_out) AS holdout_rows,
       sqrt(avg(pow(ln(1 + y) - level, 2)) FILTER (held_out)) AS constant_rmsle,
       avg(2 * (y * ln(if(y > 0, y, 1) / p) - y + p)) FILTER (held_out) AS constant_deviance
FROM labels
GROUP BY meter
