-- uses: stage_winners
SELECT study_id, l.trial_id AS light_trial_id, d.trial_id AS deep_trial_id,
       l.mean_rmse AS light_mean, list_stddev_samp(l.fold_rmse) AS light_std,
       list_min(l.fold_rmse) AS light_min, list_max(l.fold_rmse) AS light_max,
       d.mean_rmse AS deep_mean, list_stddev_samp(d.fold_rmse) AS deep_std,
       list_min(d.fold_rmse) AS deep_min, list_max(d.fold_rmse) AS deep_max,
       light_mean - deep_mean AS gain, gain / nullif(light_std, 0) AS gain_over_std
FROM stage_winners l JOIN stage_winners d USING (study_id)
WHERE l.stage = 'light' AND d.stage = 'deep'
