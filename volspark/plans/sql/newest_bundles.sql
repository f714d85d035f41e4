SELECT * FROM model_bundles
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, bundle_id DESC) = 1
