-- The error of per-series averages on each fold.
WITH roles AS (
    SELECT meter, fold::INT AS fold, building_id, ln(1 + meter_reading) AS y,
           coalesce(valid_fold, -1) < fold AS trains, valid_fold = fold AS validates
    FROM {{time_series_folds}}, range(5) folds(fold)
)
SELECT meter, fold, train_rows, count(*) AS valid_rows, count(*) - count(own_mean) AS unseen_rows,
       sqrt(avg(pow(coalesce(own_mean, meter_mean) - y, 2))) AS rmsle
FROM roles
JOIN (SELECT meter, fold, count(*) AS train_rows, avg(y) AS meter_mean
    FROM roles WHERE trains GROUP BY ALL)
    USING (meter, fold)
LEFT JOIN (SELECT meter, fold, building_id, avg(y) AS own_mean FROM roles WHERE trains GROUP BY ALL)
    USING (meter, fold, building_id)
WHERE validates
GROUP BY meter, fold, train_rows
