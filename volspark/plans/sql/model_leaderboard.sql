-- uses: scored_predictions
WITH scores AS (
    SELECT split_name, model_name, count(*) AS n_rows, sqrt(avg(residual ^ 2)) AS rmse,
           avg(abs(residual)) AS mae,
           CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual ^ 2) / var_pop(actual) END
               AS r2
    FROM scored_predictions GROUP BY ALL
)
SELECT s.*, (rank() OVER (PARTITION BY s.split_name ORDER BY s.rmse))::INTEGER AS place,
       (s.rmse / nullif(i.rmse, 0) - 1) * 100 AS rmse_change,
       (s.mae / nullif(i.mae, 0) - 1) * 100 AS mae_change,
       (s.r2 / nullif(i.r2, 0) - 1) * 100 AS r2_change
FROM scores s LEFT JOIN scores i ON i.split_name = s.split_name AND i.model_name = 'boosted'
