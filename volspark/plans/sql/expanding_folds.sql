-- uses: training_splits
WITH train AS (
    SELECT asset_id, trade_date, dense_rank() OVER (ORDER BY trade_date) - 1 AS day_no,
           count(DISTINCT trade_date) OVER () AS n, n // 5 AS m
    FROM training_splits WHERE split_name = 'train'
)
SELECT j::INTEGER AS fold_no, asset_id, trade_date,
       if(day_no < n - (4 - j) * m, 'fit', 'score') AS fold_role
FROM train, range(4) AS folds(j) WHERE m > 0 AND day_no < n - (3 - j) * m
