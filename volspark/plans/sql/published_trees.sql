-- uses: newest_bundles
-- `inputs` gives each split's feature as a position, from 1, among the ten in their usual order.
SELECT model_name, tree.head, tree.thresholds, tree.leaves,
       [list_position(['close_price', 'volume', 'trend', 'fg_index', 'cluster', 'log_return',
                       'hl_spread', 'momentum_3', 'vol_change', 'rolling_std_5'],
                      feature_names[feature + 1]) FOR feature IN tree.features] AS inputs
FROM (SELECT model_name, feature_names, unnest(trees) AS tree FROM newest_bundles)
WHERE model_name IN ('nowcast_point', 'nowcast_interval', 'forecast')
