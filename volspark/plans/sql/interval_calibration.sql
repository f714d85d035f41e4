-- uses: scored_predictions
WITH tried AS (
    SELECT asset_id, model_name, 1 + 2 * j / 49 AS factor, split_name = 'validation' AS validates,
           split_name = 'test' AS tests, (abs(residual) <= 1.959963985 * sigma * factor)::INT AS hit
    FROM scored_predictions, range(50) AS steps(j) WHERE sigma > 0
), shares AS (
    SELECT asset_id, model_name, count(*) FILTER (validates) AS n_rows, factor,
           sum(hit) FILTER (validates) AS hits, avg(hit) FILTER (validates) AS validation_after,
           avg(hit) FILTER (tests) AS test_after
    FROM tried GROUP BY ALL HAVING n_rows > 0
)
SELECT asset_id, model_name, n_rows, factor,
       first_value(validation_after) OVER rising AS validation_before, validation_after,
       first_value(test_after) OVER rising AS test_before, test_after
FROM shares WINDOW rising AS (PARTITION BY asset_id, model_name ORDER BY factor)
QUALIFY row_number() OVER (PARTITION BY asset_id, model_name
                           ORDER BY abs(100 * hits - 95 * n_rows), factor) = 1
