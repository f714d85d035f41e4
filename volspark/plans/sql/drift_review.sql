-- uses: scored_predictions
WITH yardsticks AS (
    SELECT asset_id, model_name, avg(actual) AS mean, sqrt(avg(residual ^ 2)) AS rmse,
           CASE WHEN min(actual) < max(actual) THEN stddev_samp(actual) END AS std
    FROM scored_predictions WHERE split_name = 'validation' GROUP BY ALL
), halves AS (
    SELECT asset_id, model_name, time_bucket(INTERVAL 6 MONTH, trade_date) AS half_start,
           count(*) AS n_rows, avg(actual) AS mean_actual, sqrt(avg(residual ^ 2)) AS rmse
    FROM scored_predictions WHERE split_name = 'test' GROUP BY ALL
)
SELECT h.*, (mean_actual - y.mean) / y.std AS target_shift,
       (h.rmse / nullif(y.rmse, 0) - 1) * 100 AS rmse_change
FROM halves h LEFT JOIN yardsticks y USING (asset_id, model_name)
