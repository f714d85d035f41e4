-- uses: complete_days
-- Of the returns so far, all but the last 150 weigh less than 1e-26 together.
WITH numbered AS (
    SELECT asset_id, trade_date, log_return,
           row_number() OVER (PARTITION BY asset_id ORDER BY trade_date) AS n
    FROM complete_days
), weighted AS (
    SELECT a.asset_id, a.trade_date, a.n, b.log_return AS x, pow(2 / 3, a.n - b.n) AS w,
           sum(w * x) OVER own / sum(w) OVER own AS mean
    FROM (SELECT *, unnest(range(n - 149, n + 1)) AS earlier FROM numbered) a
    JOIN numbered b ON b.asset_id = a.asset_id AND b.n = a.earlier
    WINDOW own AS (PARTITION BY a.asset_id, a.trade_date)
)
SELECT asset_id, trade_date, n AS n_returns, sum(w) AS weight_sum, sum(w * w) AS weight_square_sum,
       first(mean) AS mean_return, sum(w * (x - mean) ^ 2) AS deviation_sum,
       deviation_sum / (weight_sum - weight_square_sum / weight_sum) AS last_variance
FROM weighted WHERE n > 1 GROUP BY asset_id, trade_date, n
