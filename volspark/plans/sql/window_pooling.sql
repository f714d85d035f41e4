-- uses: sequence_windows
SELECT asset_id, trade_date, split_name,
       [list_avg([step[feature] FOR step IN inputs]) FOR feature IN range(1, 11)] AS mean_vector,
       inputs[20] AS last_vector
FROM sequence_windows
