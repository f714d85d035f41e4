-- uses: forward_target_sets
WITH figures AS (
    SELECT 'forward_' || horizon AS target_name, feature_name,
           CASE WHEN min(x) < max(x) AND min(forward_volatility) < max(forward_volatility)
                THEN corr(x, forward_volatility) END AS correlation,
           count(*) AS n_rows
    FROM (UNPIVOT forward_target_sets
          ON close_price, volume, trend, fg_index, cluster, log_return, hl_spread, momentum_3,
             vol_change, rolling_std_5
          INTO NAME feature_name VALUE x)
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY target_name
                              ORDER BY correlation DESC NULLS LAST, feature_name))::INTEGER AS place
FROM figures
