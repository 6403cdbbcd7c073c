-- Per meter and fold, its size and the deviance that a Poisson model has to beat.
WITH roles AS (
    SELECT meter, fold::INT AS fold, meter_reading AS y,
           coalesce(valid_fold, -1) < fold AS trains, valid_fold = fold AS validates
    FROM {{time_series_folds}}, range(5) folds(fold)
)
SELECT meter, fold, train_rows, count(*) AS valid_rows,
       avg(2 * (y * ln(if(y > 0, y, 1) / p) - y + p)) AS constant_deviance
FROM roles
JOIN (SELECT meter, fold, count(*) AS train_rows, nullif(avg(y), 0) AS p
    FROM roles WHERE trains GROUP BY ALL)
    USING (meter, fold)
WHERE validates
GROUP BY meter, fold, train_rows
