-- uses: weighted_returns
SELECT d.*, sqrt(last_variance) AS volatility
FROM complete_days d JOIN weighted_returns USING (asset_id, trade_date)
