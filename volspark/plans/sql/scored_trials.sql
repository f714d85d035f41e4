SELECT *, [if(isfinite(entry.rmse), entry.rmse, NULL) FOR entry IN fold_scores] AS fold_rmse,
       list_avg(fold_rmse) AS mean_rmse,
       list_avg([if(isfinite(entry.r2), entry.r2, NULL) FOR entry IN fold_scores]) AS mean_r2,
       CASE WHEN json_valid(params) THEN try_cast(params::JSON AS MAP(VARCHAR, VARCHAR)) END
           AS settings
FROM (SELECT DISTINCT * FROM tuning_trials)
