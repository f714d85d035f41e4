-- uses: panel_calendar
SELECT asset_id, trade_date AS missing_date
FROM panel_calendar ANTI JOIN panel_history USING (asset_id, trade_date)
