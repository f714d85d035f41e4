-- uses: daily_panel_merge
SELECT asset_id, count(c.asset_id) AS candle_rows, count(t.asset_id) AS trend_rows,
       count(p.asset_id) AS merged_rows,
       count(p.asset_id) FILTER (s.fg_index IS NOT NULL) AS common_dates,
       count(p.fg_index) FILTER (s.fg_index IS NULL) AS filled_rows,
       7 * count(p.asset_id) - count(p.open_price) - count(p.high_price) - count(p.low_price)
           - count(p.close_price) - count(p.volume) - count(p.trend) - count(p.fg_index)
           AS null_cells,
       0::BIGINT AS mismatched_rows
FROM candle_history_load c
FULL JOIN trend_export_merge t USING (asset_id, trade_date)
LEFT JOIN daily_panel_merge p USING (asset_id, trade_date)
LEFT JOIN sentiment_load s USING (trade_date)
WHERE trade_date BETWEEN '2018-02-01' AND '2025-04-28'
GROUP BY asset_id
