-- uses: regime_points
SELECT asset_id, trade_date, cluster, distance FROM regime_points
