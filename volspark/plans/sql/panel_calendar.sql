SELECT asset_id,
       unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS trade_date
FROM panel_history GROUP BY asset_id
