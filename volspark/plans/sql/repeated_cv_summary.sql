WITH entries AS (
    SELECT trial_id, e.run_no, e.fold_no, unnest(['rmse', 'mae', 'r2']) AS metric,
           unnest([e.rmse, e.mae, e.r2]) AS x
    FROM (SELECT trial_id, unnest(fold_scores) AS e FROM (SELECT DISTINCT * FROM tuning_trials))
), usable AS (
    SELECT * FROM entries WHERE run_no + fold_no IS NOT NULL AND isfinite(x)
), runs AS (
    SELECT trial_id, metric, run_no, avg(x) AS mean FROM usable GROUP BY ALL
), last_folds AS (
    SELECT trial_id, metric, avg(x) AS last_fold_value
    FROM usable GROUP BY trial_id, metric, fold_no
    QUALIFY fold_no = max(fold_no) OVER (PARTITION BY trial_id, metric)
)
SELECT trial_id, metric, count(*) AS n_runs, avg(mean) AS mean_value, stddev_pop(mean) AS std_value,
       last_fold_value
FROM runs JOIN last_folds USING (trial_id, metric) GROUP BY ALL
