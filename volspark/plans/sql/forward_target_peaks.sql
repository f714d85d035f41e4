-- uses: complete_days, forward_target_sets
WITH fenced AS (
    SELECT horizon, cluster, forward_volatility AS x, quantile_cont(x, 0.25) OVER own AS q1,
           quantile_cont(x, 0.5) OVER own AS median, quantile_cont(x, 0.75) OVER own AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           low - x > 1e-10 * abs(low) AS is_below, x - high > 1e-10 * abs(high) AS is_above
    FROM forward_target_sets WINDOW own AS (PARTITION BY horizon, cluster)
), boxes AS (
    SELECT horizon, cluster, count(*) AS n_values, q1, median, q3,
           min(x) FILTER (NOT is_below) AS whisker_low, max(x) FILTER (NOT is_above) AS whisker_high,
           count(*) FILTER (is_below) AS n_below, count(*) FILTER (is_above) AS n_above
    FROM fenced GROUP BY ALL
), tied AS (
    SELECT * EXCLUDE (split_name, target) FROM forward_target_sets
    QUALIFY forward_volatility
        >= (1 - 1e-9) * max(forward_volatility) OVER (PARTITION BY horizon, asset_id)
), peaks AS (
    SELECT * FROM tied
    QUALIFY row_number() OVER (PARTITION BY horizon, asset_id ORDER BY trade_date) = 1
), stretches AS (
    SELECT horizon, p.asset_id, min(d.trade_date) AS stretch_start,
           list(d.trade_date ORDER BY d.trade_date)[horizon] AS stretch_end
    FROM peaks p JOIN complete_days d ON d.asset_id = p.asset_id AND d.trade_date > p.trade_date
    GROUP BY horizon, p.asset_id
)
SELECT p.horizon, p.asset_id, trade_date, stretch_start, stretch_end,
       p.* EXCLUDE (horizon, asset_id, trade_date), b.* EXCLUDE (horizon, cluster)
FROM peaks p
JOIN stretches s ON s.horizon = p.horizon AND s.asset_id = p.asset_id
JOIN boxes b ON b.horizon = p.horizon AND b.cluster = p.cluster
