-- uses: clean_predictions
SELECT asset_id, model_name, trade_date, split_name, mu, actual - mu AS residual,
       CASE WHEN sigma > 0 THEN mu - 1.959963985 * sigma END AS low_95,
       CASE WHEN sigma > 0 THEN mu + 1.959963985 * sigma END AS high_95,
       actual BETWEEN low_95 AND high_95 AS is_covered
FROM clean_predictions WHERE mu IS NOT NULL
