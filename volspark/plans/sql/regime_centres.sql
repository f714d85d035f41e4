-- uses: newest_bundles
SELECT generate_subscripts(centres, 1)::INTEGER - 1 AS cluster,
       map(feature_names, unnest(centres)) AS centre, map(feature_names, scaler_mean) AS mean,
       map(feature_names, scaler_scale) AS scale
FROM newest_bundles WHERE model_name = 'regimes'
