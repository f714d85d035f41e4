-- uses: panel_values
WITH fenced AS (
    SELECT *, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.5) OVER own AS median,
           quantile_cont(x, 0.75) OVER own AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           low - x > 1e-10 * abs(low) AS is_below, x - high > 1e-10 * abs(high) AS is_above
    FROM panel_values WHERE x IS NOT NULL WINDOW own AS (PARTITION BY asset_id, column_name)
)
SELECT asset_id, column_name, count(*) AS n_values, q1, median, q3,
       min(x) FILTER (NOT is_below) AS whisker_low, max(x) FILTER (NOT is_above) AS whisker_high,
       count(*) FILTER (is_below) AS n_below, count(*) FILTER (is_above) AS n_above
FROM fenced GROUP BY ALL
