-- uses: panel_values
SELECT asset_id, column_name, if(column_name = 'trend', 'int', 'double') AS column_type,
       count(*) AS n_rows, n_stored - count(*) AS n_repeats, count(*) - count(x) AS n_missing,
       min(x) AS min_value, max(x) AS max_value, min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM panel_values
JOIN (SELECT asset_id, count(*) AS n_stored FROM panel_history GROUP BY ALL) USING (asset_id)
GROUP BY asset_id, column_name, n_stored
