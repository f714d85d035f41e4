-- uses: clean_panel
SELECT c.*, count(*) OVER (PARTITION BY asset_id, trade_date) AS n_copies
FROM clean_panel c JOIN panel_history USING (asset_id, trade_date)
QUALIFY n_copies > 1
