-- uses: training_splits
SELECT * EXCLUDE (volatility, target), lead(trade_date) OVER in_time AS label_date,
       lead(volatility) OVER in_time AS next_volatility, lead(target) OVER in_time AS next_target
FROM training_splits WINDOW in_time AS (PARTITION BY asset_id, split_name ORDER BY trade_date)
QUALIFY label_date IS NOT NULL
