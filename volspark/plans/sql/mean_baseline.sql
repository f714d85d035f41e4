-- uses: training_splits
SELECT split_name, count(*) AS n_rows, prediction, sqrt(avg((volatility - prediction) ^ 2)) AS rmse,
       avg(abs(volatility - prediction)) AS mae,
       CASE WHEN min(volatility) = max(volatility) THEN NULL WHEN split_name = 'train' THEN 0
            ELSE 1 - rmse ^ 2 / var_pop(volatility) END AS r2
FROM training_splits,
     (SELECT avg(volatility) AS prediction FROM training_splits WHERE split_name = 'train')
GROUP BY split_name, prediction
