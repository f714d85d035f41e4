SELECT DISTINCT asset_id, model_name, trade_date, split_name,
       if(isfinite(actual), actual, NULL) AS actual, if(isfinite(mu), mu, NULL) AS mu,
       if(isfinite(sigma), sigma, NULL) AS sigma
FROM prediction_log
