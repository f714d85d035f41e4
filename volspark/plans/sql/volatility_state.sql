-- uses: weighted_returns
SELECT asset_id, trade_date AS last_date, close_price AS last_close,
       w.* EXCLUDE (asset_id, trade_date)
FROM complete_days JOIN weighted_returns w USING (asset_id, trade_date)
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY asset_id)
