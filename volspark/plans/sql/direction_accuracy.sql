-- uses: scored_predictions
WITH moves AS (
    SELECT *, sign(mu - lag(mu) OVER in_time) = sign(actual - lag(actual) OVER in_time) AS agrees
    FROM scored_predictions
    WINDOW in_time AS (PARTITION BY asset_id, model_name, split_name ORDER BY trade_date)
)
SELECT asset_id, model_name, split_name, count(*) AS n_rows,
       avg((sign(mu) = sign(actual))::INTEGER) AS level_accuracy,
       avg(agrees::INTEGER) AS change_accuracy
FROM moves GROUP BY ALL
