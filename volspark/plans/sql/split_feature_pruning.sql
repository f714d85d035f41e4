-- uses: training_splits
SELECT 'scaled' AS scaling, * EXCLUDE (rolling_std_5, volatility, target), target AS label_value
FROM training_splits
UNION ALL BY NAME
SELECT 'unscaled' AS scaling, split_name, f.* EXCLUDE (rolling_std_5, volatility),
       f.volatility AS label_value
FROM feature_table f JOIN training_splits USING (asset_id, trade_date)
