-- uses: scored_predictions
SELECT asset_id, model_name, split_name, count(*) AS n_rows, sqrt(avg(residual ^ 2)) AS rmse,
       avg(abs(residual)) AS mae,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual ^ 2) / var_pop(actual) END AS r2,
       CASE WHEN min(actual) < max(actual) AND min(mu) < max(mu) THEN corr(mu, actual) END
           AS correlation
FROM scored_predictions GROUP BY ALL
