-- uses: panel_calendar, clean_panel
SELECT asset_id, trade_date, p.asset_id IS NULL AS is_added, close_price,
       last_value(trend IGNORE NULLS) OVER so_far AS trend,
       last_value(fg_index IGNORE NULLS) OVER so_far AS fg_index
FROM panel_calendar LEFT JOIN clean_panel p USING (asset_id, trade_date)
WINDOW so_far AS (PARTITION BY asset_id ORDER BY trade_date)
