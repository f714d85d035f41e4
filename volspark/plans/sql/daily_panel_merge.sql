-- uses: candle_history_load, trend_export_merge, sentiment_load
SELECT c.*, t.trend, s.fg_index
FROM candle_history_load c
JOIN trend_export_merge t ON t.asset_id = c.asset_id AND t.trade_date = c.trade_date
ASOF LEFT JOIN (FROM sentiment_load WHERE trade_date >= '2018-02-01') s
    ON c.trade_date >= s.trade_date
WHERE c.trade_date BETWEEN '2018-02-01' AND '2025-04-28'
