-- uses: panel_values
WITH pairs AS (
    SELECT asset_id, a.column_name AS column_a, b.column_name AS column_b,
           a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
    FROM panel_values a JOIN panel_values b USING (asset_id, trade_date)
    WHERE a.column_no < b.column_no
)
SELECT asset_id, column_a, column_b, count(x) AS n_pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
       coalesce(abs(correlation) >= 0.7, false) AS is_high
FROM pairs GROUP BY asset_id, column_a, column_b
