-- uses: scored_trials
SELECT * FROM scored_trials WHERE mean_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY study_id, stage
                           ORDER BY mean_rmse, mean_r2 DESC NULLS LAST, trial_id) = 1
