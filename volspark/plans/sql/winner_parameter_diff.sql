-- uses: stage_winners
WITH listed AS (
    SELECT study_id, l.settings AS light, d.settings AS deep,
           unnest(list_distinct(list_concat(map_keys(l.settings), map_keys(d.settings))))
               AS param_name
    FROM stage_winners l JOIN stage_winners d USING (study_id)
    WHERE l.stage = 'light' AND d.stage = 'deep'
)
SELECT study_id, param_name, light[param_name] AS light_value, deep[param_name] AS deep_value
FROM listed WHERE NOT contains(param_name, '__') AND light_value IS DISTINCT FROM deep_value
