-- uses: training_splits
SELECT asset_id, trade_date, split_name, target,
       row_number() OVER (PARTITION BY asset_id, split_name ORDER BY trade_date) - 1 AS row_no,
       [close_price, volume, trend, fg_index, cluster, log_return, hl_spread, momentum_3,
        vol_change, rolling_std_5] AS step
FROM training_splits
