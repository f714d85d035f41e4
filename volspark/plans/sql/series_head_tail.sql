-- uses: clean_panel
SELECT asset_id, trade_date,
       row_number() OVER (PARTITION BY asset_id ORDER BY trade_date) - 1 AS row_no,
       count(*) OVER (PARTITION BY asset_id) AS n_rows, row_no = n_rows - 1 AS is_latest,
       * EXCLUDE (asset_id, trade_date)
FROM clean_panel QUALIFY row_no < 10 OR row_no >= n_rows - 10
