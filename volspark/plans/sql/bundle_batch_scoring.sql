-- uses: feature_table, published_trees
WITH walks AS (
    SELECT model_name, asset_id, trade_date, head,
           [close_price, volume, trend, fg_index, cluster, log_return, hl_spread, momentum_3,
            vol_change, rolling_std_5] AS x,
           2 + (x[inputs[1]] > thresholds[1])::INTEGER AS a,
           2 * a + (x[inputs[a]] > thresholds[a])::INTEGER AS b,
           leaves[2 * b + (x[inputs[b]] > thresholds[b])::INTEGER - 7] AS leaf
    FROM feature_table, published_trees
)
SELECT model_name, asset_id, trade_date, sum(leaf) FILTER (head = 'mu') AS mu,
       exp(sum(leaf) FILTER (head = 'log_sigma')) AS sigma
FROM walks GROUP BY ALL
