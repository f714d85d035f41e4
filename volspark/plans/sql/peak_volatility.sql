-- uses: feature_table
SELECT asset_id, period_name, f.* EXCLUDE (asset_id)
FROM feature_table f, (VALUES ('all'), ('zoom')) AS periods(period_name)
WHERE period_name = 'all' OR trade_date >= '2020-01-01' AND trade_date < '2020-07-01'
QUALIFY row_number() OVER (PARTITION BY asset_id, period_name
                           ORDER BY volatility DESC, trade_date) = 1
