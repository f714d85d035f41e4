-- uses: scored_predictions
WITH centred AS (
    SELECT asset_id, model_name, row_number() OVER (own ORDER BY trade_date) AS t,
           residual - avg(residual) OVER own AS e, count(*) OVER own AS n,
           var_pop(residual) OVER own AS spread
    FROM scored_predictions WHERE split_name = 'test'
    WINDOW own AS (PARTITION BY asset_id, model_name)
    QUALIFY max(residual) OVER own - min(residual) OVER own >= 1e-12
), lags AS (
    SELECT asset_id, model_name, a.n, (a.t - b.t)::INTEGER AS lag_no,
           sum(a.e * b.e / (a.n * a.spread)) AS acf
    FROM centred a JOIN centred b USING (asset_id, model_name)
    WHERE a.t - b.t BETWEEN 1 AND 40 GROUP BY ALL
)
SELECT asset_id, model_name, lag_no, acf,
       1.959963985 * sqrt((1 + 2 * (sum(acf ^ 2) OVER so_far - acf ^ 2)) / n) AS band,
       abs(acf) > band AS is_significant
FROM lags WINDOW so_far AS (PARTITION BY asset_id, model_name ORDER BY lag_no)
