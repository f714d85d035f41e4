-- uses: column_box_stats
WITH flagged AS (
    SELECT *, min(x) OVER own < max(x) OVER own
                  AND abs(x - avg(x) OVER own) > 3 * stddev_samp(x) OVER own AS is_far
    FROM panel_values WINDOW own AS (PARTITION BY asset_id, column_name)
)
SELECT asset_id, column_name, n_values, q1, q3, n_below + n_above AS iqr_outliers,
       count(*) FILTER (is_far) AS zscore_outliers
FROM column_box_stats JOIN flagged USING (asset_id, column_name) GROUP BY ALL
