-- uses: clean_predictions
SELECT *, actual - mu AS residual FROM clean_predictions WHERE residual IS NOT NULL
