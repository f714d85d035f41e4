-- uses: scored_trials
SELECT t.trial_id, t.study_id,
       (dense_rank() OVER (PARTITION BY t.study_id ORDER BY t.trial_id) - 1)::INTEGER AS trial_no,
       t.mean_rmse, t.mean_r2,
       CASE WHEN t.mean_rmse IS NOT NULL
            THEN list_position(t.fold_rmse, list_min(t.fold_rmse)) - 1 END AS best_entry,
       b.trial_id AS best_trial_id, b.mean_rmse AS best_rmse
FROM scored_trials t
LEFT JOIN scored_trials b
    ON b.study_id = t.study_id AND b.trial_id <= t.trial_id AND b.mean_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.trial_id
                           ORDER BY b.mean_rmse, b.mean_r2 DESC NULLS LAST, b.trial_id) = 1
