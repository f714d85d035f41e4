-- uses: scored_trials
WITH listed AS (
    SELECT study_id, mean_rmse AS score, unnest(map_keys(settings)) AS param_name,
           unnest(map_values(settings)) AS setting
    FROM scored_trials WHERE mean_rmse IS NOT NULL
), means AS (
    SELECT *, avg(score) OVER (PARTITION BY study_id, param_name) AS overall,
           avg(score) OVER (PARTITION BY study_id, param_name, setting) AS alike
    FROM listed WHERE NOT contains(param_name, '__')
)
SELECT study_id, param_name, count(*) AS n_trials, count(DISTINCT [setting]) AS n_values,
       CASE WHEN min(score) < max(score)
            THEN sum((alike - overall) ^ 2) / sum((score - overall) ^ 2) END AS importance
FROM means GROUP BY ALL
