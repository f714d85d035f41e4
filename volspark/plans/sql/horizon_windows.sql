-- uses: sequence_windows
SELECT asset_id, trade_date, split_name, inputs,
       [target, lead(target) OVER in_time, lead(target, 2) OVER in_time] AS targets
FROM sequence_windows WINDOW in_time AS (PARTITION BY asset_id, split_name ORDER BY trade_date)
QUALIFY targets[3] IS NOT NULL
